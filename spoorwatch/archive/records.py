"""Serialize each record type to text. Values are written unescaped, and nulls as `null`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoorwatch.functions.text import money, render_template
from spoorwatch.sources.readers import read_records
from spoorwatch.sources.schemas import TRACKING
from spoorwatch.sources.sinks import write_tagged_text

# Output templates for each record type.
LOGIN_TEMPLATE = "LoginEvent{{userId='{user_id}', status='{status}', timestamp={timestamp_ms}, ip='{ip}'}}"
TRANSACTION_TEMPLATE = (
    "TransactionEvent{{userId='{user_id}', amount={amount}, type='{transaction_type}', "
    "systemTime={system_timestamp}}}"
)
TRACKING_TEMPLATE = (
    "EventLog{{time='{log_time}', entryid='{entryid}', event='{event_name}', project='{project}', "
    "type='{log_type}', trackSign='{track_sign}', operationNname='{operation_nname}', "
    "locationType='{location_type}', isLogin='{is_login}', platformName='{platform_name}', "
    "productCode='{product_code}', positionFullName='{position_full_name}'}}"
)


def export_events(
    logins: DataFrame, transactions: DataFrame, output_dir: str
) -> DataFrame:
    """Write records as text to LOGIN and TRANSACTION directories; return `tag`, `seq`, `line`."""
    login_lines = logins.select(F.lit("LOGIN"), "seq", render_template(LOGIN_TEMPLATE))
    transaction_lines = transactions.select(
        F.lit("TRANSACTION"),
        "seq",
        render_template(TRANSACTION_TEMPLATE, amount=money(F.col("amount"))),
    )
    lines = login_lines.union(transaction_lines).toDF("tag", "seq", "line")
    write_tagged_text(lines, f"{output_dir}/text")
    return lines


def export_tracking_log(
    spark: SparkSession, source_path: str, output_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Export tracking records from Parquet or JSON files as text; return `seq` and `line`."""
    records = read_records(spark, source_path, TRACKING, file_format)
    lines = records.select("seq", render_template(TRACKING_TEMPLATE).alias("line"))
    lines.select("line").write.mode("overwrite").text(f"{output_dir}/text")
    return lines
