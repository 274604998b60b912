"""Track each order's fulfilment stage at a per-batch cost that doesn't grow with history.

Nearly all historical orders are closed, but any of them may be reopened. A streaming aggregation emits an order's
new stage but not its previous one. Spark's state store therefore also tracks whether the order was seen before, and a
keyed table holds the stages of the few unclosed orders: a known order missing from that table was closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit, max_by, when

from orderwake.functions.orders import CLOSED, STAGES, stage
from orderwake.schemas import STRING, schema
from orderwake.streaming.state import aggregate_changed_groups, open_state_table

DELETED = "Deleted"


def get_changed_orders(decoded: DataFrame) -> DataFrame:
    """Aggregate a decoded order stream into ``id``, current ``stage`` and ``was_known`` for each batch's orders."""
    # Encode stages as integers so that Spark uses hash aggregation instead of sort aggregation.
    stage_labels = lit([*STAGES, DELETED])
    stage_code = array_position(
        stage_labels, when(col("is_delete"), DELETED).otherwise(stage())
    ).cast("int")
    latest_stage = element_at(stage_labels, max_by(stage_code, "seq"))
    return aggregate_changed_groups(
        decoded.where(col("reason").isNull()), ["id"], latest_stage.alias("stage")
    )


class OrderStages:
    """State table of unclosed orders, stored in a job's checkpoint."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._unclosed = open_state_table(
            spark, checkpoint, "stages", schema(id=STRING, stage=STRING), "id"
        )

    def before(self, changes: DataFrame, batch_id: str) -> DataFrame:
        """Return each known order's previous ``stage``. ``changes`` should be a cached ``get_changed_orders`` batch."""
        known_ids = changes.where("was_known").select("id")
        if not self._unclosed.exists(batch_id):
            return known_ids.withColumn("stage", lit(CLOSED))
        return known_ids.join(
            self._unclosed.rows_for(known_ids, batch_id), "id", "left"
        ).fillna({"stage": CLOSED})

    def remember(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert the new stages. An order that is opened and closed within one batch is never written."""
        is_closed = col("stage") == CLOSED
        self._unclosed.upsert(
            changes.where(col("was_known") | ~is_closed), batch_id, is_closed
        )
