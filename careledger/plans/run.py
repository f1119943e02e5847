"""One finance run over a landing folder: the shared intermediate tables, built lazily.

Every report reads the same cleaned visits, current cost lines, mappings and
priced visits. ``LedgerRun`` builds each of them once as a DataFrame; nothing
is collected to the driver.

A report that reads the same intermediate table through several branches
(allocation reads priced visits and the feed four to ten times) would
re-scan and re-shuffle the visit export once per branch, because each branch
prunes other columns and Spark cannot reuse the exchanges. ``keep`` makes
such a report compute each shared table once:

* ``"files"``: the table is written as Parquet under a fresh folder of
  ``spark.checkpoint.dir`` and read back. Every branch scans only its columns
  of the written table and the lineage is cut there, so a lost executor
  repeats at most the write in progress. Each run reads its inputs anew.
* ``"none"``: every branch computes the table again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger import config
from careledger.operators import allocation, claims, feed, ingest, ledger, mappings, pricing, sah, transactions
from careledger.session import work_dir
from careledger.sources.tables import Tables

KEEP_MODES = ("none", "files")

# What reports that keep tables read of them; names, notes and other text stay in the exports.
_VISITS = frozenset((
    "visit_id", "shift_id", "helper_id", "helper_region", "membership_uuid", "membership_community_name",
    "membership_funding_scheme", "scheme", "class_name", "class_group", "Class Group", "Location", "location", "Helper Region",
    "price", "original_price", "actual_hours", "projected_hours", "visit_scheduled_start_time"))
_COST_LINES = frozenset(("shift_id", "rule_name", "rate", "rate_value", "row_cost", "gl_code"))
_FEED = frozenset(("shift_id", "helper_id", "total_cost"))
WORKING_COLUMNS = {"priced": _VISITS, "package_visits": _VISITS, "workbook_visits": _VISITS, "cost_lines_gl": _COST_LINES,
                   "feed": _FEED, "sah_feed": _FEED}
# A shift's cost is all that the allocation by account and class needs of the feed.
SHIFT_COST = ("shift_id", "total_cost")
# What the feed and the allocation by helper hours read of priced visits, and the class that pricing gives them.
HELPER_VISITS = ("visit_id", "shift_id", "helper_id", "membership_community_name", "scheme", "class_name", "price",
                 "actual_hours", "projected_hours")


class LedgerRun:
    """Lazily built inputs and intermediate tables of one run over ``base_dir``.

    ``keep`` chooses how shared tables are held (see the module notes). Kept
    tables hold only the columns that reports work with (``WORKING_COLUMNS``); a report that
    needs others of the feed names them as ``feed_columns``, and one that needs fewer of priced visits
    names those as ``visit_columns``. Tables that a report reads once, named in ``read_once``, are not
    written but computed where they are read. ``exclude_zero_revenue`` drops visits whose price is 0 after
    claim pricing. A claim table may be absent; its scheme keeps exported prices.
    """

    def __init__(self, spark: SparkSession, base_dir: str, settings: config.Settings = config.DEFAULT,
                 keep: str = "none", feed_columns: tuple[str, ...] = (), exclude_zero_revenue: bool = False,
                 visit_columns: tuple[str, ...] = (), read_once: tuple[str, ...] = ()):
        if keep not in KEEP_MODES:
            raise ValueError(f"keep must be one of {', '.join(KEEP_MODES)}")
        self.spark = spark
        self.base_dir = base_dir
        self.settings = settings
        self.keep = keep
        chosen = {"feed": frozenset(feed_columns), "priced": frozenset(visit_columns)}
        self.working_columns = WORKING_COLUMNS | {name: columns for name, columns in chosen.items() if columns}
        self.read_once = read_once
        self.exclude_zero_revenue = exclude_zero_revenue
        self.tables = Tables(spark, base_dir)

    @cached_property
    def kept_dir(self) -> str:
        """Fresh folder of this run under ``spark.checkpoint.dir``."""
        return work_dir(self.spark, "ledger_run")

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` itself, or written once and read back, as ``keep`` says."""
        if self.keep == "none" or name in self.read_once:
            return df
        path = f"{self.kept_dir}/{name}"
        if name in self.working_columns:
            df = df.select(*(F.col(f"`{c}`") for c in df.columns if c in self.working_columns[name]))
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # Landing ---------------------------------------------------------------
    @cached_property
    def visits(self) -> DataFrame:
        """Every distinct cleaned visit, null shifts included."""
        return ingest.clean_visits(self.tables["visits"])

    @cached_property
    def visit_rows(self) -> DataFrame:
        """Every cleaned row of the visit export, for figures that repeated rows don't change."""
        return ingest.clean_visit_rows(ingest.named_visits(self.tables["visits"]))

    @cached_property
    def cost_lines(self) -> DataFrame:
        """Current cost lines with every source column."""
        return ingest.current_cost_lines(self.tables["shift_costs"])

    @cached_property
    def visits_ingested(self) -> DataFrame:
        """Distinct cleaned visits that name a shift (all columns kept)."""
        return self.visits.filter(self.visits["shift_id"].isNotNull())

    # Mappings --------------------------------------------------------------
    @cached_property
    def class_map(self) -> DataFrame:
        return mappings.class_map_load(self.tables["rate_classes"])

    @cached_property
    def rule_map(self) -> DataFrame:
        return mappings.rule_map_load(self.tables["rule_accounts"])

    @cached_property
    def wb_class_map(self) -> DataFrame:
        return mappings.workbook_class_map(self.tables["rate_classes"])

    @cached_property
    def wb_rule_map(self) -> DataFrame:
        return mappings.workbook_rule_map(self.tables["rule_accounts"])

    @cached_property
    def cost_lines_gl(self) -> DataFrame:
        """Current cost lines with ledger account and code by trimmed rule name."""
        return self._kept("cost_lines_gl", mappings.attach_gl(self.cost_lines, self.rule_map))

    @cached_property
    def account_costs(self) -> DataFrame:
        """What allocation needs of the cost lines, per shift and ledger account."""
        lines = allocation.allocatable_lines(self.cost_lines_gl, self.settings.currency_rates)
        return self._kept("account_costs", allocation.account_costs(lines))

    # Claims and pricing ----------------------------------------------------
    @cached_property
    def claims_expanded(self) -> DataFrame:
        """One row per visit named by a DVA claim line."""
        return claims.expand_claims(self.tables["dva_claim_lines"],
                                    self.settings.allow_truncated_claims)

    @cached_property
    def claimed_schemes(self) -> tuple[str, ...]:
        """The schemes whose claim table is there."""
        names = {"dva": "dva_claim_lines", "vhc": "vhc_claims", "chsp": "chsp_sessions"}
        return tuple(scheme for scheme, name in names.items() if self.tables.has(name))

    @cached_property
    def claims_per_visit(self) -> DataFrame | None:
        """Every claim figure that pricing needs, per visit; None without any claim table."""
        have = self.claimed_schemes
        if not have:
            return None
        return pricing.claims_per_visit(
            self.claims_expanded if "dva" in have else None, self.tables["vhc_claims"] if "vhc" in have else None,
            self.tables["chsp_sessions"] if "chsp" in have else None, self.settings)

    @cached_property
    def priced(self) -> DataFrame:
        """Every distinct visit, classed and claim-priced, all columns kept."""
        priced = pricing.price_visits(self.visits, self.class_map, self.claims_per_visit, self.claimed_schemes)
        return self._kept("priced", priced.filter("price != 0") if self.exclude_zero_revenue else priced)

    # Feed ------------------------------------------------------------------
    @cached_property
    def feed(self) -> DataFrame:
        """The full shift feed with flags, descriptors and ledger list."""
        return self._kept("feed", feed.build_shift_feed(self.priced, self.cost_lines_gl))

    # Invoices --------------------------------------------------------------
    @cached_property
    def accounts(self) -> DataFrame:
        """Invoice lines with revenue account and signed amount."""
        return self._kept("accounts", transactions.invoice_line_accounts(self.tables["invoice_lines"]))

    @cached_property
    def member_revenue(self) -> DataFrame:
        return transactions.member_revenue(self.accounts)

    # Package (SAH/HCP) variant ---------------------------------------------
    @cached_property
    def package_visits(self) -> DataFrame:
        return self._kept("package_visits", sah.package_visits(self.visits_ingested, self.accounts))

    @cached_property
    def sah_feed(self) -> DataFrame:
        return self._kept("sah_feed", sah.sah_feed(self.package_visits, self.cost_lines_gl))

    @cached_property
    def sah_cost_export(self) -> DataFrame:
        return sah.sah_cost_export(self.package_visits, self.sah_feed, self.settings)

    # Workbook ledger allocation --------------------------------------------
    @cached_property
    def workbook_lines(self) -> DataFrame:
        """Current cost lines with the workbook's account and amount."""
        return self._kept("workbook_lines", ledger.workbook_lines(self.cost_lines, self.wb_rule_map))

    @cached_property
    def workbook(self) -> ledger.WorkbookStages:
        stages = ledger.WorkbookStages(self.visits, self.cost_lines, self.wb_class_map,
                                       self.wb_rule_map, self.settings)
        if self.keep == "none":
            return stages
        # The base stages feed every branch of the allocation; keep them.
        lines = self.workbook_lines
        visits = self._kept("workbook_visits", stages.visits)
        shares = self._kept("class_hour_shares", ledger.class_hour_shares(visits))
        return ledger.WorkbookStages.from_inputs(
            lines, visits, self.settings,
            gl_costs=self._kept("gl_cost_per_shift", ledger.gl_cost_per_shift(lines, self.settings)),
            shares=shares, phases=self._kept("shift_phase", ledger.shift_phase(shares)))
