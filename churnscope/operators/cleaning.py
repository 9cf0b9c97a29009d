"""Member cleaning and encoding: salary repair, ordinal codes, dates, tenure and dummies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.config import CARD_TIERS, EDUCATION_LEVELS, MODEL_DUMMIES, StudyConfig
from churnscope.functions import code_of
from churnscope.operators.ordering import exact_percentiles
from churnscope.operators.selection import exact_quantiles


def null_negative(df: DataFrame, col: str = "salary") -> DataFrame:
    """A negative value becomes NULL; zero stays."""
    return df.withColumn(col, F.when(F.col(col) >= 0, F.col(col)))


# Groups whose medians are found in the same passes over the rows; more groups are ordered instead.
GROUPS_AT_ONCE = 64


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame | dict:
    """Exact median of `col` per non-NULL `by` value: a dict for few groups, else (by, median) rows."""
    keyed = df.where(F.col(by).isNotNull())
    value = F.col(col).cast("double")
    sizes = keyed.groupBy(by).agg(F.count(F.when(~F.isnan(value), value)).alias("n")).limit(GROUPS_AT_ONCE + 1).collect()
    if len(sizes) > GROUPS_AT_ONCE:
        return exact_percentiles(keyed, col, [0.5], by=[by]).select(by, F.col("p0").alias(f"_{col}_median"))
    names = {f"g{i}": r for i, r in enumerate(sizes)}
    wide = keyed.select(*[F.when(F.col(by) == F.lit(r[by]), F.col(col)).alias(g) for g, r in names.items()])
    found = exact_quantiles(wide, {g: [0.5] for g in names}, count={g: r["n"] for g, r in names.items()})
    return {r[by]: found[g][0] for g, r in names.items()}


def impute_group_median(df: DataFrame, col: str = "salary", by: str = "province") -> DataFrame:
    """Fill NULL `col` with the exact median of its `by` group; rows with a NULL group keep NULL."""
    medians = group_medians(df, col, by)
    if isinstance(medians, dict):
        fill = F.lit(None).cast("double")
        for group, median in medians.items():
            fill = F.when(F.col(by) == F.lit(group), F.lit(median)).otherwise(fill)
        return df.withColumn(col, F.coalesce(F.col(col), fill))
    # one row per group, checkpointed so that later statistics over the filled column reuse it
    out = df.join(medians.checkpoint(eager=True), by, "left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col(f"_{col}_median"))).drop(f"_{col}_median")


def global_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the column over all rows (a fitted scalar), None when no values."""
    return exact_quantiles(df, {col: [0.5]})[col][0]


def impute_global_median(df: DataFrame, col: str = "salary") -> DataFrame:
    """Fill what is still NULL with the exact median of the column as it stands."""
    med = global_median(df, col)
    if med is None:
        return df
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(med))))


def repair_salary(members: DataFrame, by: str = "province") -> DataFrame:
    """The members with a repaired salary.

    Negative salaries become NULL, NULLs take their province's median, then what remains takes
    the median of all salaries after the province step.
    """
    return impute_global_median(impute_group_median(null_negative(members), "salary", by), "salary")


def salary_cleaning(members: DataFrame, by: str = "province") -> DataFrame:
    """member_id, salary_raw and the repaired salary of every clean member."""
    base = members.select("member_id", by, F.col("salary").alias("salary_raw"), F.col("salary"))
    return repair_salary(base, by).select("member_id", "salary_raw", "salary")


def enroll_date() -> F.Column:
    """First day of the enrolment month; NULL when the month is outside 1 to 12."""
    ok = F.col("enrollment_month").between(1, 12) & F.col("enrollment_year").isNotNull()
    return F.when(ok, F.make_date(F.col("enrollment_year"), F.col("enrollment_month"), F.lit(1)))


def tenure_months(date_col: F.Column, cfg: StudyConfig = StudyConfig()) -> F.Column:
    """Days from the date to the as-of date over the days-per-month constant, truncated toward zero."""
    days = F.datediff(F.to_date(F.lit(cfg.as_of)), date_col)
    return (days / F.lit(cfg.days_per_month)).cast("int")


def member_encodings(members: DataFrame, cfg: StudyConfig = StudyConfig()) -> DataFrame:
    """Card tier, education level, promotion flag, enrolment date and tenure of every member."""
    return members.select("member_id", *encodings(cfg))


def encodings(cfg: StudyConfig = StudyConfig()) -> list[F.Column]:
    """The columns of `member_encodings` besides the id."""
    d = enroll_date()
    return [
        code_of("loyalty_card", CARD_TIERS).alias("card_tier"),
        code_of("education", EDUCATION_LEVELS).alias("edu_level"),
        F.col("enrollment_type").eqNullSafe(F.lit(cfg.promo_type)).cast("int").alias("is_promo"),
        d.alias("enroll_date"),
        tenure_months(d, cfg).alias("tenure_months"),
    ]


def fit_categories(df: DataFrame, wanted=MODEL_DUMMIES) -> dict[str, list[str]]:
    """Which of the wanted dummy columns (source, category, name) a one-hot encoding of `df` has.

    A category counts if it occurs and is not the first of its column by code point, which is
    dropped.  One aggregate finds that, however many distinct values the columns hold.
    """
    found = df.agg(
        *[F.min(src).alias(f"first_{i}") for i, (src, _, _) in enumerate(wanted)],
        *[F.coalesce(F.max(F.col(src) == cat), F.lit(False)).alias(f"has_{i}") for i, (src, cat, _) in enumerate(wanted)],
    ).first()
    out: dict[str, list[str]] = {src: [] for src, _, _ in wanted}
    for i, (src, cat, _) in enumerate(wanted):
        if found[f"has_{i}"] and found[f"first_{i}"] != cat:
            out[src].append(cat)
    return out


def one_hot_long(df: DataFrame, cols=("gender", "marital_status")) -> DataFrame:
    """One row per member, feature and category with a 0/1 flag (NULL gives 0).

    The categories of a column are its distinct non-NULL values, as stored, without the first by
    code point.
    """
    values = df.select("member_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols
    ])).alias("e")).select("member_id", "e.feature", "e.value")
    known = values.where(F.col("value").isNotNull()).select("feature", F.col("value").alias("category")).distinct()
    first = known.groupBy("feature").agg(F.min("category").alias("first"))
    kept = known.join(first, "feature").where(F.col("category") != F.col("first")).drop("first")
    return values.join(kept, "feature").select(
        "member_id", "feature", "category", F.col("value").eqNullSafe(F.col("category")).cast("int").alias("flag")
    )


def one_hot_wide(df: DataFrame, categories: dict[str, list[str]], wanted) -> DataFrame:
    """Add the wanted dummy columns (source, category, name); 0 when the category was not kept."""
    out = df
    for src, cat, name in wanted:
        if cat in categories.get(src, []):
            out = out.withColumn(name, F.col(src).eqNullSafe(F.lit(cat)).cast("int"))
        else:
            out = out.withColumn(name, F.lit(0))
    return out
