"""The churn study as one object: clean inputs, features, labels and the segment table.

Each step is a lazy DataFrame; the few learned values (medians, quartile edges) are fitted by
small Spark jobs.  The clean member table and the member-level base table are checkpointed to
the shared folder, which cuts their lineage so later jobs neither recompute nor re-shuffle them
and a lost executor only costs its own partitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.config import SEGMENT_TABLE_COLUMNS, StudyConfig
from churnscope.operators import cleaning, features, labels, segments, skew
from churnscope.session import checkpoint_dir
from churnscope.sources import ingest, sinks
from churnscope.sources.tables import Tables


class Study:
    """Lazily built tables of one churn study over the raw tables of `folder`."""

    def __init__(self, spark: SparkSession, folder: str, cfg: StudyConfig = StudyConfig(), fmt: str = "parquet",
                 rollup: DataFrame | None = None, salary: bool = True):
        """`rollup`, when given, replaces the member activity rollup computed from the raw
        activity table, e.g. with a snapshot kept current by a stream.  Without `salary` the base
        and segment tables lack that column, and its repair is saved."""
        self.spark = spark
        self.cfg = cfg
        self.tables = Tables(spark, folder, fmt)
        self._given_rollup = rollup
        self._with_salary = salary
        checkpoint_dir(spark)

    # inputs -----------------------------------------------------------------------------
    @cached_property
    def raw_members(self) -> DataFrame:
        return self.tables.members()

    @cached_property
    def raw_activity(self) -> DataFrame:
        return self.tables.activity()

    @cached_property
    def members(self) -> DataFrame:
        """Clean members, checkpointed: every later member-level step starts from here."""
        return ingest.clean_members(self.raw_members).checkpoint(eager=True)

    @cached_property
    def valid(self) -> DataFrame:
        return ingest.valid_activity(self.raw_activity)

    def write_quarantines(self, out: str) -> None:
        """Write the member rows of conflicting ids and the malformed activity rows under `out`."""
        # every raw id either survives into the clean table or had conflicting rows, so the
        # quarantine is the raw rows whose id is missing from the checkpointed clean table
        rejected = self.raw_members.join(self.members.select("member_id"), "member_id", "left_anti")
        sinks.write_table(rejected, f"{out}/quarantine_members")
        sinks.write_table(ingest.split_activity(self.raw_activity).quarantine, f"{out}/quarantine_activity")

    # activity ---------------------------------------------------------------------------
    @cached_property
    def rollup(self) -> DataFrame:
        if self._given_rollup is not None:
            return self._given_rollup
        return features.member_activity_rollup(skew.gathered(self.valid, "member_id"), self.cfg)

    @cached_property
    def features(self) -> DataFrame:
        """Member features.  Without a given rollup only the observation year's rows are read."""
        if self._given_rollup is not None:
            return features.features_from_rollup(self.rollup, self.cfg)
        return features.member_activity_features(self.valid, self.cfg)

    @cached_property
    def labels(self) -> DataFrame:
        """Both churn labels of every clean member.  Without a given rollup only the outcome
        window's rows are read."""
        if self._given_rollup is not None:
            flights = self.rollup.select("member_id", "label_flights")
            return labels.churn_labels_from(self.members, flights)
        return labels.churn_labels(self.members, self.valid, self.cfg)

    # members ----------------------------------------------------------------------------
    @cached_property
    def salary(self) -> DataFrame:
        return cleaning.salary_cleaning(self.members)

    @cached_property
    def encodings(self) -> DataFrame:
        return cleaning.member_encodings(self.members, self.cfg)

    @cached_property
    def member_static(self) -> DataFrame:
        """Clean members with repaired salary, codes and tenure: everything that does not depend
        on activity.  All of it follows from a member's own row and the fitted medians."""
        members = cleaning.repair_salary(self.members) if self._with_salary else self.members.drop("salary")
        return members.select("*", *cleaning.encodings(self.cfg)).drop("enroll_date")

    @cached_property
    def stored_static(self) -> DataFrame:
        """`member_static`, checkpointed, for studies over several rollups."""
        return self.member_static.checkpoint(eager=True)

    def with_rollup(self, rollup: DataFrame) -> "Study":
        """The same study over another activity rollup, reusing the member-side tables."""
        other = Study(self.spark, self.tables.folder, self.cfg, self.tables.fmt, rollup=rollup, salary=self._with_salary)
        for name in ("raw_members", "members"):
            other.__dict__[name] = getattr(self, name)
        other.__dict__["member_static"] = self.stored_static
        return other

    @cached_property
    def clv_population(self) -> DataFrame:
        """member_id and clv of every feature member (NULL clv for ids absent from the members);
        all that value tiers need, without the salary repair or the base table.  It is checkpointed,
        as the tiers read it once for their edges and once for the members."""
        ids = self.features.select("member_id")
        return ids.join(self.members.select("member_id", "clv"), "member_id", "left").checkpoint()

    @cached_property
    def base(self) -> DataFrame:
        """`base_plan`, checkpointed: the member-level table every segment and model job reads."""
        return self.base_plan.checkpoint(eager=True)

    @cached_property
    def base_plan(self) -> DataFrame:
        return self.attributed(self.rollup)

    def attributed(self, rollup: DataFrame, keep=()) -> DataFrame:
        """Feature population of a rollup with member attributes and both churn labels; ids absent
        from the members keep NULLs.

        Features and outcome-window flights come from the same rollup row, so the activity table
        is scanned and shuffled once; the labels of feature members follow from that row.
        """
        rows = features.features_from_rollup(rollup, self.cfg, keep=("label_flights", *keep))
        known = self.member_static.withColumn("_known", F.lit(True))
        joined = rows.join(known, "member_id", "left")
        joined = joined.withColumn(
            "churn_formal", F.when(F.col("_known"), F.col("cancellation_year").isNotNull().cast("int"))
        ).withColumn(
            "churn_behavioral", F.when(F.col("_known"), (F.col("label_flights") == 0).cast("int"))
        )
        return joined.drop("_known", "label_flights")

    # segments ---------------------------------------------------------------------------
    def segment_table(self, scores: DataFrame | None = None) -> DataFrame:
        """The 27-column segment table, scored by `scores` (member_id, churn_prob) or the heuristic."""
        base = self.base
        if scores is None:
            scored = base.withColumn("churn_prob", segments.heuristic_prob())
        else:
            scored = base.join(scores.select("member_id", "churn_prob"), "member_id", "left")
        tiered = segments.value_tiers(scored)
        seg = segments.segment_members(tiered, self.cfg)
        return seg.select(*[c for c in SEGMENT_TABLE_COLUMNS if self._with_salary or c != "salary"])

    @cached_property
    def heuristic_segments(self) -> DataFrame:
        """The segment table scored by the heuristic: a projection over the checkpointed base."""
        return self.segment_table()
