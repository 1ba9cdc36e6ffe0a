"""Full export of every dashboard panel from the tables maintained by the ingestion job."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, try_element_at

from marketspark.serving import MarketViews
from marketspark.session import run_in_parallel


def write_dashboard(views: MarketViews, output_path: str) -> DataFrame:
    """Write each panel to a Parquet directory under `output_path` and return the joined panels.

    The result has one row per listed stock, with its price board entry, price history, sector
    breadth, rank among the volume leaders and chart closes.
    """
    spark = views.online.spark

    def write_and_reload(name: str, panel: DataFrame) -> DataFrame:
        panel.write.parquet(f"{output_path}/{name}")
        return spark.read.schema(panel.schema).parquet(f"{output_path}/{name}")

    panels = {
        "board": views.price_board(),
        "histories": views.histories(),
        "breadth": views.breadth(),
        "leaders": views.leaders(),
        "charts": views.charts(),
    }
    write_tasks = [
        partial(write_and_reload, name, panel) for name, panel in panels.items()
    ]
    board, histories, breadth, leaders, charts = run_in_parallel(spark, write_tasks)

    sectors = breadth.filter(col("sector") != "").select(
        "sector", "bullish", "bearish", "waiting"
    )
    is_live = try_element_at("series.is_live", lit(-1))
    return (
        board.join(sectors, "sector", "left")
        .join(histories.select("symbol", "history"), "symbol", "left")
        .join(leaders.drop("volume"), "symbol", "left")
        .join(charts, "symbol", "left")
        .select(
            *("symbol", "name", "sector", "price", "volume", "has_live", "ref_price"),
            *("change_percent", "history"),
            *(
                col(count_col).alias(f"sector_{count_col}")
                for count_col in sectors.columns[1:]
            ),
            col("position").alias("leader_position"),
            "bar_share",
            coalesce("series.close_price", array()).alias("chart_closes"),
            coalesce(is_live, lit(False)).alias("has_live_bar"),
        )
    )
