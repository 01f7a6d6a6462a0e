"""Import a folder of raw CSV sources into a data folder of typed Parquet tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.columns import DAILY_COUNT_COLUMNS, DEMOGRAPHIC_COLUMNS
from reelrank.functions.values import as_id, as_number, as_time, named
from reelrank.session import create_small_dataframe, run_concurrently, write_table
from reelrank.sources.csv_tables import read_csv_table
from reelrank.sources.data_folder import LOG_TABLES, DataFolder, require_columns
from reelrank.sources.feeds import VIEWS

OPTIONAL_SOURCES = ("user_profiles", "video_captions", "video_daily")

# Columns known to contain integers.
_INTEGER_COLUMNS = (
    "user_id",
    "video_id",
    "author_id",
    "is_creator",
    "is_streamer",
    "follow_user_num",
    "fans_user_num",
    "friend_user_num",
    "register_days",
    *DEMOGRAPHIC_COLUMNS,
    *DAILY_COUNT_COLUMNS,
)
_COLUMN_PARSERS = (
    dict.fromkeys(_INTEGER_COLUMNS, as_id)
    | dict.fromkeys(("watch_ratio", "video_duration", "collect_cnt"), as_number)
    | {"time": as_time}
)


def import_sources(
    data: DataFolder, output: str, multi_line: bool = True
) -> dict[str, DataFrame]:
    """Write each CSV source to Parquet, keeping every record and assigning a 1-based ``row_id``.

    Missing and unparseable fields become null, and unknown columns remain strings. Both logs and
    their columns are required. Disabling ``multi_line`` saves a pass over each large file, but
    quoted fields must then not contain line breaks.
    """

    def import_table(table_name: str, path: str) -> DataFrame:
        raw_df = read_csv_table(data.spark, path, multi_line=multi_line)
        if table_name in LOG_TABLES:
            require_columns(raw_df, VIEWS.keys + VIEWS.required_values, path)
        parsed_cols = {
            name: _COLUMN_PARSERS[name](named(name))
            for name in raw_df.columns
            if name in _COLUMN_PARSERS
        }
        return write_table(
            raw_df.withColumns(parsed_cols), output, f"{table_name}.parquet"
        )

    paths = {table_name: data.require(table_name) for table_name in LOG_TABLES}
    paths |= {
        table_name: path
        for table_name in OPTIONAL_SOURCES
        if (path := data.locate(table_name))
    }
    tables = run_concurrently(
        data.spark, *(partial(import_table, *source) for source in paths.items())
    )
    return dict(zip(paths, tables, strict=True))


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column except ``row_id``: null and distinct counts, numeric max, total text length."""

    def build_cell_struct(name: str, dtype: str) -> Column:
        is_numeric = dtype in ("bigint", "double")
        value = named(name) + 0 if is_numeric else named(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            value.cast("string").alias("value"),
            (value if is_numeric else F.lit(None)).cast("double").alias("number"),
            F.length(value if dtype == "string" else F.lit(None)).alias("length"),
        )

    column_types = df.drop("row_id").dtypes
    frequency = F.col("copies")
    is_null = F.col("value").isNull()
    stats_df = (
        df.select(
            "row_id",
            F.inline(F.array(*(build_cell_struct(*column) for column in column_types))),
        )
        .groupBy("column_name", "value", "number", "length")
        .agg(F.count("*").alias("copies"), F.max("row_id").alias("last"))
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("records"),
            F.sum(F.when(is_null, frequency)).alias("null_values"),
            F.max(F.when(is_null, F.col("last"))).alias("last_null_record"),
            F.count("value").alias("distinct_values"),
            F.max("number").alias("max_number"),
            F.sum(F.col("length") * frequency).alias("characters"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name, _ in column_types], "column_name string"
    )
    count_cols = ["records", "null_values", "distinct_values"]
    return names_df.join(stats_df, "column_name", "left").fillna(0, count_cols)
