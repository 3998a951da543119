"""SQL queries that answer business questions from published gold tables without scanning trips."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.partitions import Month

MEAN_AMOUNT_BY_MONTH_SQL = """
    SELECT ano, mes, avg_total_amount AS media_valor_total_recebido
    FROM IDENTIFIER(:mart)
    ORDER BY ano, mes
"""

MEAN_PASSENGERS_BY_HOUR_SQL = """
    SELECT hora AS hora_do_dia, avg_passenger_count AS media_passageiros
    FROM IDENTIFIER(:mart)
    WHERE ano = :ano AND mes = :mes
    ORDER BY hora_do_dia
"""


def mean_amount_by_month(spark: SparkSession, table_name: str) -> DataFrame:
    """Query a monthly revenue mart for the mean amount per trip in each month."""
    return spark.sql(MEAN_AMOUNT_BY_MONTH_SQL, args={"mart": table_name})


def mean_passengers_by_hour(
    spark: SparkSession, table_name: str, month: Month
) -> DataFrame:
    """Query an hourly passengers mart for the mean passengers per trip by hour in ``month``."""
    return spark.sql(
        MEAN_PASSENGERS_BY_HOUR_SQL, args={"mart": table_name, **month.partition}
    )
