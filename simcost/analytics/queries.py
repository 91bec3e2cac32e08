"""Entry points that run the audits and analyses directly on the input tables.

Every function takes a Spark session and the input directory. To run several, persist the
attributed charges once and call the underlying functions on them instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from simcost.analytics import (
    closing,
    costs,
    identity,
    invoice_audits,
    ownership,
    registry_audits,
    sims,
    sketches,
    states,
)
from simcost.config import CLOSING_CALENDAR, DEFAULT_CALENDAR, Calendar, Rules
from simcost.operators import aeris
from simcost.operators.charges import (
    billed_lines,
    consolidate_charges,
    sim_monthly_charges,
)
from simcost.operators.ownership import expand_active_links
from simcost.operators.temporal import within
from simcost.plans.costing import Costing
from simcost.session import stage
from simcost.sources.responses import eseye_sim_list, parse_wl_sim_list
from simcost.sources.tables import Tables
from simcost.suppliers import AERIS_LAYOUT, ESEYE_LAYOUT, VODAFONE_LAYOUT

# Layouts whose lines include a tariff and are filtered and consolidated before reporting.
_CONSOLIDATED_LAYOUTS = (AERIS_LAYOUT, ESEYE_LAYOUT, VODAFONE_LAYOUT)


def _costing_without_states(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> Costing:
    return Costing(Tables(spark, data_dir), calendar, with_states=False)


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile each invoice's billed total with its summary total."""
    costing = _costing_without_states(spark, data_dir, calendar)
    billed = billed_lines(costing.tables.all_lines()).where(within(costing.calendar))
    return invoice_audits.invoice_reconciliation(billed, costing.itemised)


def dropped_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the charges excluded by the itemisation rules, by reason."""
    return invoice_audits.dropped_charges(
        Tables(spark, data_dir).all_lines(_CONSOLIDATED_LAYOUTS)
    )


def duplicate_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice lines and the amount to dispute."""
    return invoice_audits.duplicate_invoice_lines(Tables(spark, data_dir).all_lines())


def billed_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose total differs from the sum of their charges."""
    lines = Tables(spark, data_dir).all_lines(invoice_audits.CHARGE_COLUMNS)
    return invoice_audits.billed_total_mismatches(lines)


def double_charged_sims(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find SIMs whose charges are double-counted across multiple devices in the reports."""
    costing = _costing_without_states(spark, data_dir, calendar)
    billed = sim_monthly_charges(costing.tables.all_lines())
    return invoice_audits.double_charged_sims(costing.itemised, billed)


def eseye_tariff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each Eseye SIM's billed tariff against the SIM list."""
    tables = Tables(spark, data_dir)
    sim_list = eseye_sim_list(tables["api_responses"])
    return invoice_audits.eseye_tariff_audit(sim_list, tables["eseye_lines"])


def restated_owner_costs(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare each owner's cost with and without the three quirks of the default rules."""
    reported = _costing_without_states(spark, data_dir, calendar)
    rules = Rules(keep_last_resort=True, clean_first=True, keep_null_keys=True)
    restated = replace(reported, rules=rules, saved_catalog=reported.catalog)
    return invoice_audits.restated_owner_costs(reported.summary, restated.summary)


def audit_line_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic audit sample of invoice lines, weighted by amount."""
    return invoice_audits.audit_line_sample(Tables(spark, data_dir).all_lines())


def unbilled_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find owned devices that have a SIM installed but no invoice charges."""
    tables = Tables(spark, data_dir)
    costing = Costing(
        tables, calendar, saved_snapshot=stage(Costing(tables, calendar).snapshot)
    )
    return registry_audits.unbilled_devices(costing.snapshot, costing.itemised)


def snapshot_dropouts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find devices owned at month end but missing from the snapshot, and the rule responsible."""
    costing = Costing(Tables(spark, data_dir), calendar)
    return registry_audits.snapshot_dropouts(
        expand_active_links(costing.named_links, costing.calendar),
        costing.owners,
        costing.tables["products"],
        costing.rules.excluded_owners,
    )


def registry_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and dangling foreign keys in the registry."""
    return registry_audits.registry_integrity_audit(Tables(spark, data_dir))


def cost_rollup(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate yearly cost with all subtotals over supplier, owner and product."""
    return costs.cost_rollup(
        _costing_without_states(spark, data_dir, calendar).itemised
    )


def owner_cost_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return each owner's monthly total, month-over-month change, YTD total and cost share."""
    return costs.owner_cost_trend(
        _costing_without_states(spark, data_dir, calendar).itemised, calendar
    )


def device_cost_distribution(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Summarise the distribution of monthly device cost by product and state."""
    return costs.device_cost_distribution(
        Costing(Tables(spark, data_dir), calendar).itemised
    )


def top_cost_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the ten most expensive devices per owner and month."""
    return costs.top_cost_devices(
        _costing_without_states(spark, data_dir, calendar).itemised
    )


def device_lifetime_cost(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the lifetime cost of each device."""
    return costs.device_lifetime_cost(
        Costing(Tables(spark, data_dir), calendar).itemised
    )


def prorated_owner_cost(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly cost per owner, prorated by ownership duration."""
    costing = _costing_without_states(spark, data_dir, calendar)
    return costs.prorated_owner_cost(
        costing.itemised, costing.owner_links, costing.calendar
    )


def missing_invoice_accruals(
    spark: SparkSession, data_dir: str, calendar: Calendar = CLOSING_CALENDAR
) -> DataFrame:
    """Estimate each owner's accrued cost for completed months that a supplier has not billed."""
    costing = _costing_without_states(spark, data_dir, calendar)
    return closing.missing_invoice_accruals(costing)


def cost_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in each supplier's total since its previous invoice."""
    return sims.cost_change_bridge(
        sim_monthly_charges(Tables(spark, data_dir).all_lines())
    )


def unattributed_sim_spells(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find SIMs billed for three or more consecutive months with no matching device."""
    return sims.unattributed_sim_spells(
        _costing_without_states(spark, data_dir, calendar).itemised
    )


def idle_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancellation candidates: rented SIMs with no usage for three or more billed months."""
    return sims.idle_sims(Tables(spark, data_dir)["wl_lines"])


def data_charge_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect data charges far above the SIM's recent baseline."""
    return sims.data_charge_spikes(
        sim_monthly_charges(Tables(spark, data_dir).all_lines())
    )


def cheapest_eseye_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Eseye package that would have been cheapest for each SIM and month."""
    return sims.cheapest_eseye_package(Tables(spark, data_dir)["eseye_lines"])


def roaming_cost_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise Aeris SIM usage and cost per megabyte by roaming zone."""
    return sims.roaming_cost_by_zone(Tables(spark, data_dir)["aeris_lines"])


def tariff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each SIM's tariff changes, with its cost before and after."""
    lines = Tables(spark, data_dir).all_lines(_CONSOLIDATED_LAYOUTS)
    return sims.tariff_changes(consolidate_charges(lines))


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trial-to-paid conversion of Aeris SIMs by cohort."""
    return sims.trial_conversion(Tables(spark, data_dir)["aeris_lines"])


def device_history_periods(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Collapse device snapshots into SCD Type 2 history, with one row per unchanged period."""
    return ownership.device_history_periods(
        Costing(Tables(spark, data_dir), calendar).snapshot, calendar
    )


def ownership_transfers(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the devices that changed owner, entered or left the fleet each month."""
    return ownership.ownership_transfers(
        Costing(Tables(spark, data_dir), calendar).owned_devices, calendar
    )


def ownership_overlaps(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find intervals in which two owners held the same device."""
    links = Tables(spark, data_dir)["product_entity_linker"]
    return ownership.ownership_overlaps(links, calendar.as_of)


def ownership_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between each device's ownership intervals."""
    return ownership.ownership_gaps(Tables(spark, data_dir)["product_entity_linker"])


def time_in_state(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute the time the fleet spent in each state per month."""
    tables = Tables(spark, data_dir)
    return states.time_in_state(
        tables["product_states"], tables["registry_names"], calendar
    )


def late_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-order state changes that arrived after a newer one."""
    return states.late_state_records(Tables(spark, data_dir)["product_states"])


def sim_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by linked SIM identifiers, so each cluster can be corrected together."""
    tables = Tables(spark, data_dir)
    responses = tables["api_responses"]
    records = [
        parse_wl_sim_list(responses),
        eseye_sim_list(responses),
        aeris.sim_charges(tables["aeris_lines"]),
    ]
    return identity.sim_identity_clusters(tables["products"], records)


def approx_billed_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of billed SIMs per supplier."""
    return sketches.approx_billed_sims(
        billed_lines(Tables(spark, data_dir).all_lines())
    )


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of cost per SIM on each invoice."""
    return sketches.approx_charge_quantiles(
        sim_monthly_charges(Tables(spark, data_dir).all_lines())
    )


def approx_noisy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: devices with a disproportionate share of each month's state changes."""
    return sketches.approx_noisy_devices(Tables(spark, data_dir)["product_states"])


def approx_reporting_devices(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate distinct reporting devices per day and over a trailing 30-day window."""
    return sketches.approx_reporting_devices(
        Tables(spark, data_dir)["product_states"], calendar
    )
