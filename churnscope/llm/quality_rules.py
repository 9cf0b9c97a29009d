"""Heuristic quality rules whose cutoffs keep false rejections under a proven limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from churnscope.session import work_path

#: Largest share of good documents of a stratum that its cutoff may reject, and how sure that is.
MAX_FALSE_REJECTIONS = 0.02
CONFIDENCE = 0.95

MIN_WORDS = 50

#: How bad a text looks: the largest of its measures, in whole thousandths of a usual limit of each.  The limits are
#: fixed, not learned, so that the good labelled documents are free to prove the cutoff: 2 % symbols, half of the
#: words repeated, 30 % repeated lines, 10 characters a word.
SCORE = """greatest(
    n_symbols * 50000 DIV greatest(word_chars, 1), n_repeat_words * 2000 DIV greatest(n_words, 1),
    n_dup_lines * 10000 DIV greatest(3 * n_lines, 1), word_chars * 100 DIV greatest(n_words, 1))"""

_BLANK = r"[\\x20\\x09-\\x0D]"


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of every document, with the columns `keep` beside them; a null text counts as empty.

    n_words: runs without ASCII white space; word_chars: their code points; n_symbols: characters
    of `#*$%&|<>`; n_lines: lines with a word; n_dup_lines: those equal to an earlier line;
    n_repeat_words: words inside three-word windows that occur at least twice in the text.
    Windows of a text are compared by a 64-bit hash.
    """
    # A lambda over a one-element array names a value once, so that long arrays are not computed again per element.
    bind = lambda value, name, body: f"element_at(transform(array({value}), {name} -> {body}), 1)"
    windows = "transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))"
    repeated = (
        "transform(filter(s, (x, i) -> x.h = get(s, i - 1).h OR x.h = get(s, i + 1).h), x -> x.i)"
    )
    covered = (
        "aggregate(array_sort(p), named_struct('next', 0, 'n', 0), "
        "(a, i) -> named_struct('next', i + 3, 'n', a.n + i + 3 - greatest(a.next, i)), a -> a.n)"
    )
    by_hash = "sort_array(transform(h, (x, i) -> named_struct('h', x, 'i', i)))"
    some_repeat = f"CASE WHEN size(array_distinct(h)) = size(h) THEN 0 ELSE {bind(by_hash, 's', bind(repeated, 'p', covered))} END"
    words = f"filter(split(body, '{_BLANK}+'), w -> w <> '')"
    lines = f"filter(split(body, '\\n'), l -> l RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')"
    from_words = bind(words, "words", f"named_struct('n', size(words), 'repeats', CASE WHEN size(words) < 4 THEN 0 ELSE {bind(windows, 'h', some_repeat)} END)")
    from_lines = bind(lines, "ls", "named_struct('n', size(ls), 'dups', size(ls) - size(array_distinct(ls)))")
    return (
        docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("body"))
        .select(
            "doc_id", *keep,
            F.expr(f"length(body) - regexp_count(body, '{_BLANK}')").alias("word_chars"),
            F.expr("regexp_count(body, '[#*$%&|<>]')").alias("n_symbols"),
            F.expr(from_words).alias("of_words"), F.expr(from_lines).alias("of_lines"),
        )
        .select(
            "doc_id", *keep, F.col("of_words.n").cast("long").alias("n_words"),
            F.col("word_chars").cast("long").alias("word_chars"), F.col("n_symbols").cast("long").alias("n_symbols"),
            F.col("of_lines.n").cast("long").alias("n_lines"), F.col("of_lines.dups").cast("long").alias("n_dup_lines"),
            F.col("of_words.repeats").cast("long").alias("n_repeat_words"),
        )
    )


def base_failed() -> Column:
    """Too short, or over half of the words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def allowed_rejections(n: str, rate: float, doubt: float) -> Column:
    """The most rejections among n good documents that prove a true rate of at most `rate`.

    It is the largest k with P(X <= k) <= doubt for X binomial with n trials at that rate, which is
    where the exact upper confidence bound for k of n meets the rate; -1 if even k = 0 proves too little.
    """
    return F.expr(f"""
        aggregate(sequence(0, CAST(ceil({n} * {rate}D) AS INT)),
            named_struct('log_p', {n} * ln(1D - {rate}D), 'below', 0D, 'k', -1),
            (a, k) -> named_struct(
                'log_p', a.log_p + ln(greatest({n} - k, 1) / (k + 1D)) + ln({rate}D / (1D - {rate}D)),
                'below', a.below + exp(a.log_p),
                'k', IF(a.below + exp(a.log_p) <= {doubt}D, k, a.k)),
            a -> a.k)""")


def risk_controlled_cutoffs(
    counts: DataFrame, labels: DataFrame, stratum: str = "lang",
    max_false_rejections: float = MAX_FALSE_REJECTIONS, confidence: float = CONFIDENCE,
) -> DataFrame:
    """Highest accepted score per stratum: (stratum, cutoff).

    `labels` holds doc_id and quality (1 for good).  A cutoff is the lowest score that rejects no
    more good labelled documents than the exact binomial bound allows.  The doubt is shared among
    the strata (Bonferroni), so with the given confidence no stratum loses more than the permitted
    share of its good documents.  Strata with too few labels to prove that (217 for each of four)
    get no cutoff and reject nothing.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    values = (
        counts.join(good, "doc_id", "left_semi").where(~base_failed())
        .select(F.col(stratum).alias("stratum"), F.expr(SCORE).alias("value"))
        .groupBy("stratum", "value").agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy("stratum")
    above = group.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    tests = values.select("stratum").distinct().count() or 1
    allowed = allowed_rejections("total", max_false_rejections, (1 - confidence) / tests)
    return (
        values.withColumn("total", F.sum("n").over(group)).withColumn("rejected", F.coalesce(F.sum("n").over(above), F.lit(0)))
        .groupBy("stratum", "total").agg(F.collect_list(F.struct("value", "rejected")).alias("steps"))  # whole thousandths: few
        .withColumn("allowed", allowed)
        .select("stratum", F.expr("array_min(transform(filter(steps, s -> s.rejected <= allowed), s -> s.value))").alias("cutoff"))
        .where("cutoff IS NOT NULL")
    )


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict of every document: one row per input row.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed and
    kept.  A document is kept if it passes the base rule and its score is within the cutoff of
    its stratum (its language; null is a stratum of its own), if that has one.
    """
    spark = docs.sparkSession
    text_counts(docs, stratum).write.parquet(at := work_path(spark, "quality-counts"))
    counts = spark.read.parquet(at)
    risk_controlled_cutoffs(counts, labels, stratum).write.parquet(at := work_path(spark, "quality-cutoffs"))
    limits = spark.read.parquet(at)
    passes = F.coalesce(F.expr(SCORE) <= F.col("cutoff"), F.lit(True))
    return (
        counts.join(limits, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
        .withColumn("base_failed", base_failed())
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & passes).alias("kept"))
    )
