"""Keep the shift feed current as visits and cost-line versions arrive.

Visit and cost-line files are streamed together; every micro-batch

1. adds its raw rows to the landed history, in a folder of its own (repeats are
   harmless: visits are de-duplicated by ID and line versions by (line, update
   time));
2. finds the shifts it touches: shifts of its visits, shifts of its cost
   lines, and every shift that any version of those lines names;
3. recomputes the feed for those shifts only, from the whole history of those
   shifts, with claim pricing from the claim tables (the first feed has nothing
   to merge with and is computed from all rows at once);
4. writes a new feed version: untouched rows as they were plus the
   recomputed rows.

A feed version is written once per batch ID and is committed when its write
completes, so a restart replays at most the unfinished batch and skips a
batch whose version already exists. The claim figures per visit are computed
once per run, not per batch; shifts whose claims changed since the last run
are recomputed before its first batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import config
from careledger.functions.text import clean_id
from careledger.operators import claims, feed, ingest, mappings, pricing
from careledger.sources.storage import committed_versions, path_exists, read_latest_version
from careledger.sources.tables import Tables
from careledger.streaming.jobs import stream_source

INCREMENTAL_FEED_COLUMNS = ("shift_id", "helper_id", "revenue", "total_cost", "profit", "margin",
                            "visit_count")
# Feed versions between those of two batches are left to claim changes.
BATCH_STEP = 1_000_000


class IncrementalFeed:
    """Feed store under ``store_root``, fed by micro-batches of visit and cost-line rows.

    ``reference_dir`` holds the mappings and claim tables used for pricing.
    """

    def __init__(self, spark: SparkSession, reference_dir: str, store_root: str,
                 settings: config.Settings = config.DEFAULT):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.settings = settings
        self.reference_dir = reference_dir
        ref = Tables(spark, reference_dir)
        self.class_map = mappings.class_map_load(ref["rate_classes"])
        self.rule_map = mappings.rule_map_load(ref["rule_accounts"])
        self.claims_per_visit: DataFrame | None = None

    def refresh_claims(self) -> None:
        """Read the claim tables anew and recompute the shifts of visits whose claims changed.

        Claim figures are numbered like the first feed version that may use
        them, so after a stop the figures behind the latest feed are known.
        """
        latest = max(committed_versions(self.spark, self.feed_root), default=0)
        used = [v for v in committed_versions(self.spark, self.claims_root) if v <= latest]
        ref = Tables(self.spark, self.reference_dir)
        expanded = claims.expand_claims(ref["dva_claim_lines"], self.settings.allow_truncated_claims)
        per_visit = pricing.claims_per_visit(expanded, ref["vhc_claims"], ref["chsp_sessions"], self.settings)
        path = f"{self.claims_root}/version={latest + 1}"
        per_visit.write.mode("overwrite").parquet(path)
        self.claims_per_visit = new = self.spark.read.parquet(path)
        visits = self._history(self.visits_path)
        if not used or visits is None:
            return
        old = self.spark.read.parquet(f"{self.claims_root}/version={used[-1]}")
        changed = old.exceptAll(new).unionByName(new.exceptAll(old)).select("visit_id").distinct()
        shifts = visits.join(changed, "visit_id", "left_semi").select(clean_id("visit_shift_id").alias("shift_id"))
        touched = self._stored_shifts(shifts, latest + 1)
        if not touched.isEmpty():
            self._recompute(touched, latest + 1)

    # Store layout ------------------------------------------------------------
    @property
    def claims_root(self) -> str:
        return f"{self.root}/claims_per_visit"

    @property
    def visits_path(self) -> str:
        return f"{self.root}/history/visits"

    @property
    def costs_path(self) -> str:
        return f"{self.root}/history/shift_costs"

    @property
    def feed_root(self) -> str:
        return f"{self.root}/feed"

    def _history(self, path: str) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        # Each batch has a folder of its own; rows of older stores lie beside them.
        return self.spark.read.option("recursiveFileLookup", "true").parquet(path)

    def _kept(self, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
        """The rows of a batch, read back from the history.

        A batch of a stream reads its source files whole whenever it is used, so it is used once.
        """
        folder = f"{path}/batch-{batch_id}"
        rows.write.mode("append").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def current_feed(self) -> DataFrame | None:
        """The feed as of the last committed batch."""
        latest, _ = read_latest_version(self.spark, self.feed_root)
        return latest

    def committed(self, batch_id: int) -> bool:
        return (batch_id + 1) * BATCH_STEP in committed_versions(self.spark, self.feed_root)

    def _stored_shifts(self, shifts: DataFrame, version: int) -> DataFrame:
        """The distinct shift IDs that a feed version recomputes."""
        path = f"{self.root}/touched/version={version}"
        shifts.filter(F.col("shift_id").isNotNull()).distinct().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # One batch -----------------------------------------------------------------
    def apply(self, visits_batch: DataFrame | None, costs_batch: DataFrame | None, batch_id: int) -> None:
        """Merge one batch of raw visit and cost-line rows into the stored feed."""
        if self.committed(batch_id):
            return
        if self.claims_per_visit is None:
            self.refresh_claims()
        visits = None if visits_batch is None else self._kept(visits_batch, self.visits_path, batch_id)
        costs = None if costs_batch is None else self._kept(costs_batch, self.costs_path, batch_id)
        version = (batch_id + 1) * BATCH_STEP
        if self.current_feed() is None:
            self._recompute(None, version)
            return
        touched_parts = []
        if costs is not None:
            touched_parts.append(costs.select(clean_id("shift_id").alias("shift_id")))
            # Every version counts, also those of this batch.
            ids = costs.select("shift_cost_line_id").distinct()
            versions = self._history(self.costs_path).join(ids, "shift_cost_line_id", "left_semi")
            touched_parts.append(versions.select(clean_id("shift_id").alias("shift_id")))
        if visits is not None:
            touched_parts.append(visits.select(clean_id("visit_shift_id").alias("shift_id")))
        self._recompute(self._stored_shifts(reduce(DataFrame.unionByName, touched_parts), version), version)

    def _recompute(self, touched: DataFrame | None, version: int) -> None:
        """Write a feed version in which the touched shifts follow from the whole history.

        Without ``touched`` all shifts do.
        """
        visits_all = self._history(self.visits_path)
        costs_all = self._history(self.costs_path)
        old = self.current_feed()
        if visits_all is None:
            recomputed = None
        else:
            # Only rows of touched shifts are read past the scan: the history is
            # filtered before it is de-duplicated, never shuffled whole.
            if touched is not None:
                visits_all = visits_all.join(
                    touched, clean_id("visit_shift_id") == touched["shift_id"], "left_semi")
            priced = pricing.price_visits(ingest.clean_visits(visits_all), self.class_map, self.claims_per_visit)
            if costs_all is None:
                lines = self._empty_lines()
            elif touched is None:
                lines = ingest.current_cost_lines(costs_all)
            else:
                lines = self._touched_lines(costs_all, touched)
            recomputed = feed.build_shift_feed(priced, mappings.attach_gl(lines, self.rule_map))
            recomputed = recomputed.select(*feed.SHIFT_FEED_COLUMNS)
        if old is None or touched is None:
            new = recomputed
        elif recomputed is None:
            new = old
        else:
            new = old.join(touched, "shift_id", "left_anti").unionByName(recomputed)
        if new is None:
            return
        new.write.mode("overwrite").parquet(f"{self.feed_root}/version={version}")

    @staticmethod
    def _touched_lines(costs_all: DataFrame, touched: DataFrame) -> DataFrame:
        """Current cost lines of the touched shifts, from their whole version history.

        A line is a candidate when any of its versions names a touched shift;
        its latest version is taken over all its versions and kept when that
        version's shift is touched, so a line moved to an untouched shift by a
        correction is not pulled back to its old shift.
        """
        named = costs_all.join(touched, clean_id(costs_all["shift_id"]) == touched["shift_id"],
                               "left_semi")
        candidates = named.select("shift_cost_line_id").distinct()
        current = ingest.current_cost_lines(costs_all.join(candidates, "shift_cost_line_id", "left_semi"))
        return current.join(touched, "shift_id", "left_semi")

    def _empty_lines(self) -> DataFrame:
        schema = ("shift_cost_line_id bigint, shift_id string, helper_id string, rule_name string, "
                  "rate string, units double, shift_cost_line_amount double, shift_updated_at timestamp")
        return ingest.derive_cost_fields(self.spark.createDataFrame([], schema))

    # Streaming driver ----------------------------------------------------------
    def foreach_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` target: split the tagged union back into its two tables."""
        visits = batch.filter(F.col("_source") == "visits").select(*self._visit_cols)
        costs = batch.filter(F.col("_source") == "shift_costs").select(*self._cost_cols)
        self.apply(visits, costs, batch_id)

    def run(self, landing_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
            timeout_s: float | None = None) -> None:
        """Process every claim, visit and cost-line file that has landed and stop."""
        self.refresh_claims()
        v = stream_source(self.spark, landing_dir, "visits", max_files_per_trigger)
        c = stream_source(self.spark, landing_dir, "shift_costs", max_files_per_trigger)
        self._visit_cols = v.columns
        self._cost_cols = c.columns
        tagged = (v.withColumn("_source", F.lit("visits"))
                  .unionByName(c.withColumn("_source", F.lit("shift_costs")), allowMissingColumns=True))
        query = (tagged.writeStream.foreachBatch(self.foreach_batch)
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True).start())
        if query.awaitTermination(timeout_s) is False:
            query.stop()
            raise TimeoutError(f"the feed did not catch up in {timeout_s} seconds")


def incremental_feed_table(store: IncrementalFeed) -> DataFrame:
    """The stored feed in its published columns."""
    current = store.current_feed()
    if current is None:
        return store.spark.createDataFrame(
            [], "shift_id string, helper_id string, revenue double, total_cost double, "
                "profit double, margin double, visit_count bigint")
    return current.select(*INCREMENTAL_FEED_COLUMNS)
