"""Incrementally update the WL SIM catalog from the stream of supplier responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simcost.functions.sims import derive_ctn
from simcost.operators.relational import union_all
from simcost.session import run_concurrently
from simcost.sources.responses import (
    parse_sim_tariff_details,
    find_unparseable_responses,
    parse_wl_sim_list,
)
from simcost.streaming.job import BatchTable, StreamJob

_ENDPOINTS = ["sim_list", "sim_details"]


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each SIM's latest listing and details; both structs sort by (response_id, position)."""
    return entries.groupBy("iccid").agg(
        F.expr("max(listing) AS listing"), F.expr("max(details) AS details")
    )


class SimCatalog(StreamJob):
    """Maintain one current row per SIM once its listing and details have arrived, in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.cards = BatchTable(spark, f"{folder}/cards", _get_latest_entries)
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(F.col("endpoint").isin(_ENDPOINTS))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listings_df = parse_wl_sim_list(batch_df).selectExpr(
            "iccid", "struct(response_id, position, imsi, msisdn, status) AS listing"
        )
        details_df = parse_sim_tariff_details(batch_df).selectExpr(
            "iccid",
            "struct(response_id, position, tariff_name, mno_account) AS details",
        )
        sims_df = _get_latest_entries(
            union_all([listings_df, details_df]).where("iccid IS NOT NULL")
        )
        writes = [
            partial(self.cards.write, sims_df, batch_id),
            partial(
                self.quarantine.write,
                find_unparseable_responses(batch_df, _ENDPOINTS),
                batch_id,
            ),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return (
            self.cards.read()
            .where("listing IS NOT NULL AND details IS NOT NULL")
            .selectExpr(
                "iccid",
                "listing.imsi",
                "listing.msisdn",
                "listing.status",
                "details.tariff_name",
                "details.mno_account",
            )
            .withColumn("ctn", derive_ctn())
        )
