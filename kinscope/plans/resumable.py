"""A similarity join split into checkpointed work units, so that a long run can be resumed."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinscope.kernels.reducers import AllMatches
from kinscope.operators.filing import prefix_buckets
from kinscope.operators.measures import MEASURES, Measure
from kinscope.operators.packing import materialize_vectors
from kinscope.operators.partitioning import choose_task_count
from kinscope.operators.tiles import MAX_TILE_SIDE, Tiling, build_tiles, score_tiles
from kinscope.operators.vectorizers import VECTORIZERS
from kinscope.plans.similarity import (
    DEFAULT_MEASURE,
    DEFAULT_THRESHOLD,
    DEFAULT_VECTORIZER,
)
from kinscope.sources.collection import Collection
from kinscope.storage.files import SharedPath
from kinscope.storage.scratch import materialize, scratch_scope
from kinscope.storage.tables import PartTable

PAIR_SCHEMA = "id_a string, id_b string, score double"


@dataclass(frozen=True)
class ResumableRun:
    """A run that checkpoints its options, join tiles and completed work units in ``folder``.

    The tiles are snapshotted first, so every unit sees the same documents even if the source changes
    mid-run. A unit is a subset of tiles stored together, so it reads only its own tiles and a skewed
    bucket is spread across many units. Each pair belongs to exactly one tile, so the units cover
    every pair exactly once, even if the run resumes on a different cluster.
    """

    folder: str
    units: int = 16
    vectorizer: str = DEFAULT_VECTORIZER
    measure: str = DEFAULT_MEASURE
    threshold: float = DEFAULT_THRESHOLD

    def __post_init__(self) -> None:
        if self.units < 1:
            raise ValueError("a run needs at least one unit")
        VECTORIZERS.require(self.vectorizer)
        if not isinstance(MEASURES.require(self.measure), Measure):
            raise ValueError("a resumable run needs a measure that tiles can score")

    def advance(self, collection: Collection, max_units: int | None = None) -> int:
        """Process pending units, up to ``max_units`` if given, and return the number processed."""
        spark = collection.documents.sparkSession
        measure = MEASURES.require(self.measure)
        tiles = self._frozen_tiles(collection)
        pair_table = self._pairs(spark)
        committed_parts = {part.name for part in pair_table.history()}
        pending_units = [
            unit for unit in range(self.units) if f"unit-{unit}" not in committed_parts
        ]
        units_to_run = pending_units[:max_units]
        for unit in units_to_run:
            tile_rows = tiles.where(F.col("unit") == unit)
            tiling = Tiling(
                tile_rows, choose_task_count(spark, tile_rows.count() / MAX_TILE_SIDE)
            )
            unit_pairs = score_tiles(tiling, AllMatches(), self.threshold, measure)
            pair_table.append(f"unit-{unit}", unit_pairs.drop("dot"))
        if units_to_run == pending_units and not self.is_complete(spark):
            self._complete_marker(spark).write_text("")
        return len(units_to_run)

    def is_complete(self, spark: SparkSession) -> bool:
        return self._complete_marker(spark).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the pairs of a completed run as ``id_a``, ``id_b`` and ``score``."""
        if not self.is_complete(spark):
            raise RuntimeError(f"the run in {self.folder} is not complete")
        return self._pairs(spark).read()

    def _pairs(self, spark: SparkSession) -> PartTable:
        return PartTable(spark, f"{self.folder}/pairs", PAIR_SCHEMA)

    def _complete_marker(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, f"{self.folder}/_COMPLETE")

    def _frozen_tiles(self, collection: Collection) -> DataFrame:
        """Load the tile snapshot, creating it on first use. Raise if the options have since changed."""
        spark = collection.documents.sparkSession
        tile_table = PartTable(spark, f"{self.folder}/tiles")
        options_path = SharedPath(spark, f"{self.folder}/options.json")
        options_json = json.dumps(
            {name: value for name, value in asdict(self).items() if name != "folder"}
        )
        if not tile_table.has("tiles"):
            options_path.write_text(options_json)
            measure = MEASURES.require(self.measure)
            with scratch_scope():
                vectors = materialize_vectors(
                    VECTORIZERS.require(self.vectorizer)(collection), measure
                )
                buckets = prefix_buckets(vectors, None, self.threshold, measure)
                tile_rows = build_tiles(
                    materialize(vectors.withColumn("buckets", buckets))
                ).rows
                tile_rows = tile_rows.withColumn(
                    "unit", F.expr(f"pmod(bucket % {self.units} + tile, {self.units})")
                )
                tile_table.append("tiles", tile_rows.orderBy("unit", "bucket", "tile"))
        elif options_path.read_text() != options_json:
            raise ValueError(
                f"the run in {self.folder} was started with {options_path.read_text()}"
            )
        return tile_table.read()
