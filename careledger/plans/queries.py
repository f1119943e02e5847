"""Named reports: each takes ``(spark, base_dir)`` and returns its DataFrame.

``base_dir`` is a landing folder holding one Parquet dataset per table
(``visits``, ``shift_costs``, ``rate_classes``, ``rule_accounts``,
``dva_claim_lines``, ``vhc_claims``, ``chsp_sessions``, ``invoice_lines``,
``member_profiles``, ``crm_pages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import (allocation, bookings, claims, feed, geo, ingest, ledger, mappings, pricing,
                                  records, reports, restatement, sah, star, transactions, worked_time)
from careledger.plans import publish
from careledger.plans.run import HELPER_VISITS, SHIFT_COST, LedgerRun
from careledger.session import work_dir
from careledger.streaming import jobs
from careledger.streaming.incremental_feed import IncrementalFeed, incremental_feed_table


# Landing -------------------------------------------------------------------
def visits_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean visit table: one row per visit that names a shift."""
    return ingest.visits_ingest(LedgerRun(spark, base_dir).tables["visits"])


def cost_lines_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cost-line table: latest version of each line, parsed rate and line cost."""
    return ingest.cost_lines_upsert(LedgerRun(spark, base_dir).tables["shift_costs"])


def export_duplicates_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated export rows and superseded cost-line versions per table."""
    run = LedgerRun(spark, base_dir)
    return ingest.export_duplicates_audit(run.tables["visits"], run.tables["shift_costs"])


# Mappings ------------------------------------------------------------------
def class_map_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit-rate key to class, first mapping winning."""
    return LedgerRun(spark, base_dir).class_map


def rule_map_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay-rule key to ledger account and numeric code, first mapping winning."""
    return LedgerRun(spark, base_dir).rule_map


def visit_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit's class and whether its rate is mapped."""
    run = LedgerRun(spark, base_dir)
    return mappings.visit_classes(run.visits, run.class_map)


def cost_line_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cost lines with ledger account, code and allocatable flag."""
    run = LedgerRun(spark, base_dir)
    return mappings.cost_line_accounts(run.cost_lines, run.rule_map)


# Claims and pricing --------------------------------------------------------
def claims_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """DVA claim lines expanded to one row per visit with split charges."""
    return LedgerRun(spark, base_dir).claims_expanded.select(*claims.CLAIMS_EXPORT_COLUMNS)


def claim_expansion_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim lines read and rows written per source file and overall."""
    return claims.claim_expansion_stats(LedgerRun(spark, base_dir).claims_expanded)


def orphan_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanded claim rows whose visit is not in the export."""
    run = LedgerRun(spark, base_dir)
    return claims.orphan_claims(run.claims_expanded, run.tables["visits"])


def priced_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every visit priced from funder claims, with its class."""
    return pricing.priced_visits(LedgerRun(spark, base_dir).priced)


def claim_match_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eligible and matched visits per claim-priced scheme."""
    return pricing.claim_match_stats(LedgerRun(spark, base_dir).priced)


def unclaimed_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim-funded visits without a claim row."""
    return pricing.unclaimed_visits(LedgerRun(spark, base_dir).priced)


def vhc_claim_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """VHC rate and co-payment applied per claimed visit."""
    return pricing.vhc_claim_rates(LedgerRun(spark, base_dir).tables["vhc_claims"])


def visit_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim-priced visits with the workbook class and class group."""
    run = LedgerRun(spark, base_dir)
    return pricing.visit_revenue(run.priced, run.wb_class_map)


def scheme_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, visits and hours per scheme and month."""
    return pricing.scheme_monthly_revenue(LedgerRun(spark, base_dir).priced)


# Shift feed ----------------------------------------------------------------
def shift_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profit per shift."""
    return feed.shift_feed(LedgerRun(spark, base_dir).feed)


def shift_feed_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay-rule flags and ledger list per feed shift."""
    return feed.shift_feed_flags(LedgerRun(spark, base_dir).feed)


def shift_feed_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payroll descriptors and client mix per feed shift."""
    return feed.shift_feed_descriptors(LedgerRun(spark, base_dir).feed)


def billable_shift_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed shifts with positive revenue and at least one cost line."""
    return feed.billable_shift_feed(LedgerRun(spark, base_dir).feed)


def cost_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payroll cost between lines and feed, with what was dropped."""
    run = LedgerRun(spark, base_dir, keep="files")
    return feed.cost_reconciliation(run.priced, run.cost_lines_gl, run.feed)


def run_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline totals of the feed run."""
    return feed.run_totals(LedgerRun(spark, base_dir).feed)


def cost_only_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts with cost lines but no visit."""
    run = LedgerRun(spark, base_dir)
    return feed.cost_only_shifts(run.visits, run.cost_lines)


def helper_monthly_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, cost and profit per helper and month."""
    return feed.helper_monthly_profit(LedgerRun(spark, base_dir).feed)


def community_monthly_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, cost and profit per community and month."""
    run = LedgerRun(spark, base_dir, keep="files")
    return feed.community_monthly_margin(run.priced, run.feed)


# Visit cost allocation -----------------------------------------------------
def allocation_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether cost allocation applies to each visit, and if not why."""
    run = LedgerRun(spark, base_dir, keep="files")
    marked = allocation.with_feed_membership(run.priced, run.feed)
    status = allocation.allocation_status(marked, allocation.helper_hours_table(marked, "feed"))
    return status.select("visit_id", "helper_id", "shift_id", "in_feed", "helper_hours",
                         "allocation_ok", "allocation_reason")


def helper_hours_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each helper's feed cost spread over the helper's visits by hours, with on-cost."""
    run = LedgerRun(spark, base_dir, keep="files", visit_columns=HELPER_VISITS, read_once=("cost_lines_gl", "feed"))
    out = allocation.helper_hours_allocation(run.priced, run.feed, "feed", run.settings, whole_feed=True)
    return out.select("visit_id", "helper_id", "helper_cost", "helper_hours",
                      "visit_cost_allocated", "allocation_method")


def helper_all_hours_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Helper-hours allocation over all the helper's hours, in or out of the feed."""
    run = LedgerRun(spark, base_dir, keep="files", visit_columns=HELPER_VISITS, read_once=("cost_lines_gl", "feed"))
    out = allocation.helper_hours_allocation(run.priced, run.feed, "all", run.settings, whole_feed=True)
    return out.select("visit_id", "helper_id", "helper_cost", "helper_hours", "visit_cost_allocated")


def helper_cost_from_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost per helper when every visiting helper is charged the whole shift."""
    run = LedgerRun(spark, base_dir, keep="files")
    return allocation.helper_cost_from_visits(run.priced, run.feed)


def visit_cost_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit: wage cost split by account, rate rank and class, scaled to feed cost, with on-cost."""
    run = LedgerRun(spark, base_dir, keep="files", feed_columns=SHIFT_COST)
    out = allocation.visit_cost_allocation(run.priced, run.feed, run.cost_lines_gl, "gl_class",
                                           run.settings)
    return out.select("visit_id", "shift_id", "helper_id", "class_name", "actual_hours",
                      "shift_total_cost", "visit_cost_allocated", "allocation_method",
                      "allocation_ok", "allocation_reason")


def allocation_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost before on-cost per shift, account, class, location and class group."""
    run = LedgerRun(spark, base_dir, keep="files", feed_columns=SHIFT_COST)
    return allocation.allocation_detail(run.priced, run.cost_lines_gl, run.feed, run.settings)


def class_account_monthly_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly wage cost per class and ledger account from the allocation detail."""
    run = LedgerRun(spark, base_dir, keep="files", feed_columns=SHIFT_COST)
    detail = allocation.allocation_detail(run.priced, run.cost_lines_gl, run.feed, run.settings)
    return allocation.class_account_monthly_cost(detail, run.priced)


def enriched_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priced visits with shift totals, allocated cost, status and member revenue share."""
    run = LedgerRun(spark, base_dir, keep="files", feed_columns=SHIFT_COST)
    return allocation.enriched_visits(run.priced, run.feed, run.cost_lines_gl, run.member_revenue,
                                      "gl_class", run.settings, run.tables["visits"])


# Invoices ------------------------------------------------------------------
def invoice_line_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each invoice line's revenue account and signed amount."""
    return LedgerRun(spark, base_dir).accounts.select(*transactions.INVOICE_ACCOUNT_COLUMNS)


def member_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service and care-management revenue per client account."""
    return LedgerRun(spark, base_dir).member_revenue


def purchases_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named purchases per client account and their total net of the package fee."""
    run = LedgerRun(spark, base_dir)
    return transactions.purchases_export(run.accounts, run.visits, run.settings)


def visit_member_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each member's invoiced revenue shared over the member's visits by hours."""
    run = LedgerRun(spark, base_dir, keep="files")
    return transactions.visit_member_revenue(run.priced, run.member_revenue)


# Package (SAH/HCP) variant -------------------------------------------------
def sah_shift_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift feed over package visits of invoiced clients, without claim pricing."""
    return LedgerRun(spark, base_dir).sah_feed.select(*sah.SAH_FEED_COLUMNS)


def sah_cost_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allocated wage cost per package visit."""
    return LedgerRun(spark, base_dir, keep="files").sah_cost_export


def sah_enriched_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package visits of one community with allocated cost and member revenue."""
    run = LedgerRun(spark, base_dir, keep="files")
    return sah.sah_enriched_visits(run.package_visits, run.sah_feed, run.member_revenue,
                                   settings=run.settings)


def sah_visits_without_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package visits whose client has no invoice line."""
    run = LedgerRun(spark, base_dir)
    return sah.sah_visits_without_invoices(run.visits_ingested, run.accounts)


def member_margin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Package margin per client account."""
    run = LedgerRun(spark, base_dir, keep="files")
    return sah.member_margin(run.member_revenue, run.sah_cost_export)


# Star schema ---------------------------------------------------------------
def star_shift_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift fact keeping cost-only shifts, lines rounded before summing."""
    run = LedgerRun(spark, base_dir)
    return star.star_shift_fact(run.visits, run.cost_lines)


def star_cost_line_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cost lines with rounded cost, backfilled helper and allowance flags."""
    run = LedgerRun(spark, base_dir)
    return star.star_cost_line_feed(run.cost_lines, run.visits)


def membership_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, revenue and hours per shift, helper and membership attributes."""
    return star.membership_bridge(LedgerRun(spark, base_dir).visits_ingested)


def membership_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """How mixed each shift's client attributes are."""
    return star.membership_diagnostics(star.membership_bridge(LedgerRun(spark, base_dir).visits_ingested))


# Workbook ledger allocation ------------------------------------------------
def gl_cost_per_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbook cost per shift for each wage account."""
    return LedgerRun(spark, base_dir).workbook.gl_costs


def class_hour_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each class's share of its shift's hours."""
    return LedgerRun(spark, base_dir).workbook.shares


def shift_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phase 1 or Phase 2 per shift."""
    return LedgerRun(spark, base_dir).workbook.phases


def hours_only_gl_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allowance and travel accounts split by hour share."""
    return LedgerRun(spark, base_dir).workbook.hours_only


def single_group_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wages of single-group shifts split by hour share."""
    return LedgerRun(spark, base_dir, keep="files").workbook.single_group


def top_rate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wage lines of multi-group shifts tagged by rate rank."""
    return LedgerRun(spark, base_dir, keep="files").workbook.ranked


def mixed_group_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-rate lines to aged care, other lines to other classes, renormalised."""
    return LedgerRun(spark, base_dir, keep="files").workbook.mixed


def no_priority_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of multi-group shifts without aged care split over all classes."""
    return LedgerRun(spark, base_dir, keep="files").workbook.no_priority


def workbook_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven wage accounts allocated to classes as the finance workbook does."""
    return LedgerRun(spark, base_dir, keep="files").workbook.allocation()


def workbook_allocation_conserving(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger-to-class allocation that keeps every dollar."""
    return ledger.conserving_allocation(LedgerRun(spark, base_dir, keep="files").workbook)


def stage_tables_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the workbook allocation and its intermediate tables; return their manifest.

    The tables are written under a fresh folder of the shared checkpoint
    folder; the manifest names each table, its path and its row count.
    """
    out_dir = work_dir(spark, "stage_tables_sink")
    paths = ledger.publish_stage_tables(spark, LedgerRun(spark, base_dir).workbook, out_dir)
    return ledger.published_manifest(spark, paths)


# Geo -----------------------------------------------------------------------
def geo_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit's client coordinates from the fetched profiles."""
    run = LedgerRun(spark, base_dir)
    return geo.geo_enrichment(run.visits, run.tables["member_profiles"])


def geo_enrichment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well client profiles cover the visits."""
    run = LedgerRun(spark, base_dir)
    return geo.geo_enrichment_stats(run.visits, run.tables["member_profiles"])


def enrich_first_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trial geo-enrichment of the 100 visits with the lowest IDs."""
    run = LedgerRun(spark, base_dir)
    return geo.enrich_first_n(run.visits, run.tables["member_profiles"], 100)


# Audit and management reports ----------------------------------------------
def late_visit_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits that reached the export late, per month of service."""
    return reports.late_visit_exports(LedgerRun(spark, base_dir).visits)


def mapping_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits without a class and cost lines without a ledger account."""
    run = LedgerRun(spark, base_dir)
    return reports.mapping_coverage(pricing.visit_revenue(run.priced, run.wb_class_map),
                                    run.workbook.lines)


def cost_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of workbook line cost with exact quartiles."""
    return reports.cost_profile(LedgerRun(spark, base_dir, keep="files").workbook_lines)


def cost_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of line cost per ledger account."""
    return reports.cost_profile_approx(LedgerRun(spark, base_dir).workbook.lines)


def top_gl_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent ledger accounts among current lines."""
    return reports.top_gl_accounts(LedgerRun(spark, base_dir).workbook.lines)


def records_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM deal records from landed response pages as one flat table."""
    return records.records_export(LedgerRun(spark, base_dir).tables["crm_pages"])


# Streams ---------------------------------------------------------------------
def _stream_to_table(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    work = work_dir(spark, name)
    jobs.run_to_sink(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def claims_expand_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """DVA claim lines expanded as they arrive on a stream, into an exactly-once sink."""
    lines = jobs.stream_source(spark, base_dir, "dva_claim_lines")
    return _stream_to_table(spark, "claims_expand_stream", jobs.claims_stream(lines))


def transaction_classify_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invoice lines classified into revenue accounts as they arrive on a stream."""
    lines = jobs.stream_source(spark, base_dir, "invoice_lines")
    return _stream_to_table(spark, "transaction_classify_stream", jobs.transactions_stream(lines))


def cost_line_flags_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost-line rows tagged with line cost and pay-rule flags as they arrive on a stream."""
    lines = jobs.stream_source(spark, base_dir, "shift_costs")
    return _stream_to_table(spark, "cost_line_flags_stream", jobs.cost_line_flags_stream(lines))


def shift_feed_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shift feed kept current batch by batch from streamed visits and cost lines."""
    work = work_dir(spark, "shift_feed_incremental")
    store = IncrementalFeed(spark, base_dir, f"{work}/store")
    store.run(base_dir, f"{work}/checkpoint")
    return incremental_feed_table(store)


# Monthly job ---------------------------------------------------------------
def profitability_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of a whole monthly run: rows and total of each published report."""
    root = work_dir(spark, "profitability")
    publish.publish_run(spark, base_dir, root)
    return publish.read_published(spark, root, "manifest")


def funder_claim_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Funder claims of visits that weren't completed, have another scheme or are claimed from several funders."""
    run = LedgerRun(spark, base_dir)
    return pricing.funder_claim_audit(run.visits, run.claims_per_visit)
