"""Roll-ups of the item margin behind the ranking, trend and item views.

Ratios are always sum(cmg) / sum(m2) over the rows with a non-null margin,
never an average of row ratios; the rows left out are counted beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _has_cmg():
    return F.col("cmg").isNotNull()


def _ratio_of_sums(cmg: str = "cmg_ok", m2: str = "m2_ok"):
    return F.when(F.col(m2) > 0, F.col(cmg) / F.col(m2).cast("double"))


def customer_month_margin(margin: DataFrame) -> DataFrame:
    """One row per period and customer with summed measures and margin per m²."""
    return (
        margin.groupBy("period", "cod_cliente")
        .agg(
            F.min("cliente").alias("cliente"),
            F.sum("m2").cast("decimal(28,4)").alias("m2"),
            *[F.sum(c).alias(c) for c in ("ingresos", "cv_pintura", "cv_quimicos", "cv_mod", "cmg")],
            F.sum(F.when(_has_cmg(), F.col("cmg"))).alias("cmg_ok"),
            F.sum(F.when(_has_cmg(), F.col("m2"))).alias("m2_ok"),
            F.count(F.lit(1)).alias("n_items"),
            F.count_if(~_has_cmg()).alias("n_excluded"),
        )
        .select(
            "period", F.month("period").alias("mes"), "cod_cliente", "cliente", "m2",
            "ingresos", "cv_pintura", "cv_quimicos", "cv_mod", "cmg",
            _ratio_of_sums().alias("cmg_por_m2"), "n_items", "n_excluded",
        )
    )


def customer_ranking(margin: DataFrame) -> DataFrame:
    """Annual ranking of customers by margin per m², every customer ranked.

    The rank window runs over one row per customer and year (already
    aggregated), not over margin rows.
    """
    yearly = (
        margin.groupBy(F.year("period").alias("year"), "cod_cliente")
        .agg(
            F.min("cliente").alias("cliente"),
            F.sum(F.when(_has_cmg(), F.col("m2"))).cast("decimal(28,4)").alias("m2"),
            F.sum(F.when(_has_cmg(), F.col("cmg"))).alias("cmg"),
            F.count_if(~_has_cmg()).alias("n_excluded"),
        )
        .withColumn("cmg_por_m2", _ratio_of_sums("cmg", "m2"))
    )
    w = Window.partitionBy("year").orderBy(F.col("cmg_por_m2").desc_nulls_last())
    return yearly.select(
        "year", "cod_cliente", "cliente", "m2", "cmg", "cmg_por_m2",
        F.rank().over(w).cast("int").alias("rank"), "n_excluded",
    )


def customer_trend(margin: DataFrame, customers: list[int]) -> DataFrame:
    """Monthly margin per m² of the chosen customers, ordered by customer and period."""
    m = customer_month_margin(margin.filter(F.col("cod_cliente").isin(customers)))
    return m.select("period", "mes", "cod_cliente", "cliente", "m2", "cmg", "cmg_por_m2").orderBy(
        "cod_cliente", "period"
    )


def item_drilldown(margin: DataFrame, customer: int) -> DataFrame:
    """Area, margin and margin per m² by item for one customer over the whole span."""
    return (
        margin.filter(F.col("cod_cliente") == F.lit(customer))
        .groupBy("articulo")
        .agg(
            F.min("descripcion").alias("descripcion"),
            F.sum("m2").cast("decimal(28,4)").alias("m2"),
            F.sum(F.when(_has_cmg(), F.col("cmg"))).alias("cmg"),
            F.sum(F.when(_has_cmg(), F.col("m2"))).alias("m2_ok"),
            F.count_distinct("period").alias("n_months"),
            F.count_if(~_has_cmg()).alias("n_excluded"),
        )
        .select("articulo", "descripcion", "m2", "cmg", _ratio_of_sums("cmg", "m2_ok").alias("cmg_por_m2"),
                "n_months", "n_excluded")
    )


def seasonality(margin: DataFrame) -> DataFrame:
    """Each month's totals against the mean month of its year.

    The window runs over one row per month, a table bounded by the calendar.
    """
    monthly = margin.groupBy("period").agg(
        F.sum("m2").cast("decimal(28,4)").alias("m2"), F.sum("ingresos").alias("ingresos"), F.sum("cmg").alias("cmg")
    ).withColumn("year", F.year("period"))
    w = Window.partitionBy("year")

    def index(c: str):
        mean = F.avg(F.col(c).cast("double")).over(w)
        return F.when(mean != 0, F.col(c).cast("double") / mean)

    return monthly.select(
        "period", "year", F.month("period").alias("mes"), "m2", "ingresos", "cmg",
        index("m2").alias("m2_index"), index("ingresos").alias("ingresos_index"), index("cmg").alias("cmg_index"),
    )


def customer_margin_change(margin: DataFrame) -> DataFrame:
    """Per customer and month, margin per m² against the customer's previous month with rows.

    The window runs over one row per customer and month (the roll-up), so a
    customer's partition holds at most one row per month.
    """
    m = customer_month_margin(margin).select("cod_cliente", "cliente", "period", "cmg", "cmg_por_m2")
    w = Window.partitionBy("cod_cliente").orderBy("period")
    prev = F.lag("cmg_por_m2").over(w)
    return m.select(
        "cod_cliente", "cliente", "period", "cmg", "cmg_por_m2",
        F.lag("period").over(w).alias("prev_period"),
        prev.alias("prev_cmg_por_m2"),
        (F.col("cmg_por_m2") - prev).alias("change"),
    )


def customer_pareto(margin: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Per year, customers by total margin with their share, cumulative share and ABC class.

    Customers are taken in descending margin (ties by code); class A while
    the share of the customers before them is below ``a_share``, B below
    ``b_share``, else C. Customers without a margin get no class. The window
    runs over one row per customer and year.
    """
    y = margin.groupBy(F.year("period").alias("year"), "cod_cliente").agg(
        F.min("cliente").alias("cliente"), F.sum("cmg").alias("cmg")
    )
    w_year = Window.partitionBy("year")
    w_run = Window.partitionBy("year").orderBy(F.col("cmg").desc_nulls_last(), F.col("cod_cliente")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum("cmg").over(w_year)
    share = F.when(total != 0, F.col("cmg") / total)
    cum = F.when(total != 0, F.sum("cmg").over(w_run) / total)
    df = y.select("year", "cod_cliente", "cliente", "cmg", share.alias("share"), cum.alias("cum_share"))
    before = F.col("cum_share") - F.col("share")
    cls = F.when(F.col("cmg").isNull() | F.col("share").isNull(), F.lit(None)).when(
        before < a_share, F.lit("A")).when(before < b_share, F.lit("B")).otherwise(F.lit("C"))
    return df.withColumn("class", cls)


def loss_making_items(margin: DataFrame) -> DataFrame:
    """Items with a negative margin in some month: months lost, total loss, customers involved."""
    neg = margin.filter(F.col("cmg") < 0)
    return neg.groupBy("articulo").agg(
        F.min("descripcion").alias("descripcion"),
        F.count_distinct("period").alias("n_months"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("cmg").alias("loss"),
        F.sum("m2").cast("decimal(28,4)").alias("m2"),
        F.count_distinct("cod_cliente").alias("n_customers"),
    )
