"""Rights-per-parcel ratios, updated incrementally by adding each batch to the stored totals."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws, expr, lit, pmod, struct

from acreline.operators.joins import flag_matches
from acreline.plans.ownership.rights import (
    COUNTY_KEY,
    county_ratios,
    rights_by_parcel,
    rights_by_tract,
)
from acreline.plans.ownership.tracts import compute_tract_factor
from acreline.sources.store import StoredTable, spread_evenly
from acreline.sources.workspace import materialized, scratch
from acreline.streaming.live_table import LiveTable

# Number of hash buckets. Counted parcels are sorted by bucket so that a small batch reads only the buckets it needs.
_BUCKETS = 4096


class CountyRatios(LiveTable):
    """Rights per parcel for each review and county. Only the tracts in a batch are joined to their parcels.

    Right counts are additive, but each parcel must be counted once, so counted parcels are stored with the ID of
    the first batch they appeared in. Totals are committed under the batch ID, which makes replays idempotent.
    """

    name = "county_ratios"
    source = "ownership_rights"

    @cached_property
    def _counted(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/counted_parcels", keep=1)

    @cached_property
    def _ratios(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/ratios", keep=1)

    @cached_property
    def _factors(self) -> DataFrame:
        return materialized(
            compute_tract_factor(self.tables.tracts, self.settings.ownership)
        )

    def _additions(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's rights per parcel, with ``parcel_count`` set to 0 if an earlier batch counted it."""
        by_tract = rights_by_tract(batch_df, self.settings.ownership)
        parcels = rights_by_parcel([by_tract], self.tables, self.settings.ownership)
        key = struct(*COUNTY_KEY, "gis_link")
        parcels = materialized(
            parcels.withColumns({"parcel": key, "bucket": pmod(F.hash(key), _BUCKETS)})
        )
        if not self._counted.exists():
            return parcels
        (buckets,) = parcels.agg(
            concat_ws(",", lit(-1), collect_set(col("bucket").cast("string")))
        ).first()
        candidates = self._counted.read().filter(
            f"batch_id < {batch_id} AND bucket IN ({buckets})"
        )
        flagged = flag_matches(
            parcels,
            candidates.join(parcels, "parcel", "left_semi"),
            "parcel",
            "counted",
        )
        return materialized(flagged.withColumn("parcel_count", expr("int(!counted)")))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ratios.label() == str(batch_id):
            return
        factors = self._factors
        with scratch():
            counts = self._additions(batch_df, batch_id)
            new_parcels = counts.filter("parcel_count = 1").select("parcel", "bucket")
            self._counted.append(
                spread_evenly(new_parcels.withColumn("batch_id", lit(batch_id))),
                ["bucket"],
            )
            if self._ratios.exists():
                counts = counts.unionByName(
                    self._ratios.read(), allowMissingColumns=True
                )
            self._ratios.replace(
                county_ratios(counts, factors, self.settings.ownership), str(batch_id)
            )

    def read(self) -> DataFrame:
        return self._ratios.read()
