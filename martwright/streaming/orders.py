"""Streaming updates to the order star schema and its daily totals from batch files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.frames import union_all
from martwright.functions.numbers import AMOUNT_TYPE
from martwright.plans.orders.job import BATCH_PREFIX
from martwright.plans.orders.star import OrderStar
from martwright.sources.feeds import ORDER_BATCHES
from martwright.sources.warehouse import Table, Warehouse
from martwright.streaming.deliveries import Delivery, Inbox, for_each_delivery

_GROUP_COLUMNS = ("date_key", "sales_channel")
_MEASURES = {"order_count": "bigint", "units": "bigint", "net_sales": AMOUNT_TYPE}
DAILY_NET_SALES = Table(
    "daily_net_sales", {"date_key": "int", "sales_channel": "string", **_MEASURES}
)


def run(
    spark: SparkSession,
    input_path: str,
    warehouse_path: str,
    progress_path: str,
    *,
    multiline: bool = True,
    daily_totals: bool = False,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Load each ``orders_batch_<label>.csv`` that arrives in ``input_path`` into a warehouse with master data loaded.

    With ``daily_totals``, also maintain net sales per day and channel.
    """
    inbox = Inbox(input_path, BATCH_PREFIX, ORDER_BATCHES, multiline=multiline)
    star = OrderStar(Warehouse(spark, warehouse_path))
    return ingest_orders(
        inbox,
        star,
        progress_path,
        daily_totals=daily_totals,
        poll_interval=poll_interval,
    )


def ingest_orders(
    inbox: Inbox,
    star: OrderStar,
    progress_path: str,
    *,
    daily_totals: bool = False,
    poll_interval: str | None = None,
) -> StreamingQuery:
    """Load each delivery as one batch. A failed delivery stops the stream and is retried on restart."""
    summaries = {DAILY_NET_SALES: update_daily_net_sales} if daily_totals else {}

    def load_batch(delivery: Delivery) -> None:
        star.commit(
            star.prepare(delivery.label, delivery.rows), delivery.token, summaries
        )
        star.fold_corrections()

    return for_each_delivery(
        inbox, star.warehouse, progress_path, load_batch, poll_interval
    )


def update_daily_net_sales(
    totals: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Add new fact versions to the totals and subtract superseded ones. Groups left with no orders are dropped."""

    def to_signed_deltas(facts_df: DataFrame, sign: int) -> DataFrame:
        return facts_df.selectExpr(
            *_GROUP_COLUMNS,
            f"{sign} AS order_count",
            f"{sign} * quantity AS units",
            f"{sign} * net_amount AS net_sales",
        )

    combined_df = union_all(
        [totals, to_signed_deltas(added, 1), to_signed_deltas(removed, -1)]
    )
    return (
        combined_df.groupBy(*_GROUP_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .filter("order_count > 0")
    )
