"""Parsing, profiling and repair of CSV records.

Every function takes a DataFrame of chunks, as returned by `sources.csv_files.read_chunks`. A chunk is a sequence
of complete records, with its `file_name`, `text`, record offset (`records_before`) and the file's `header` record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions import csv_text
from crawlrisk.functions.sql import literals, quoted
from crawlrisk.functions.text import lower_case
from crawlrisk.schemas import Schema

_CHUNK_COLUMNS = ("part_no", "records_before", "header", "text")


def parse_raw_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, including headers, with a 1-based per-file `record_no` and string `fields`."""
    passthrough_cols = [
        quoted(name) for name in chunks_df.columns if name not in _CHUNK_COLUMNS
    ]
    records_df = chunks_df.selectExpr(
        *passthrough_cols,
        "records_before",
        f"posexplode({csv_text.split_records('text')}) AS (_index, _record)",
    )
    return records_df.selectExpr(
        *passthrough_cols,
        "records_before + _index + 1 AS record_no",
        f"{csv_text.fields('_record')} AS fields",
    )


def parse_typed_records(chunks_df: DataFrame, schema: Schema) -> DataFrame:
    """Return one row per data record, with its raw `fields`, a `problem` code and the typed schema columns.

    `problem` is the first failed check among 'bad_header', 'extra_fields' and 'bad_number', or null if the record
    is valid. All schema columns are null for invalid records. Short records are padded with nulls.
    """
    header_names = (
        f"transform({csv_text.fields('header')}, name -> {lower_case('name')})"
    )
    header_checked_df = chunks_df.withColumn(
        "_header_ok",
        F.expr(f"{header_names} = array({literals(name.lower() for name in schema)})"),
    )
    records_df = parse_raw_records(header_checked_df).where("record_no > 1")

    numeric_checks = " ".join(
        f"WHEN '{dtype}' THEN {csv_text.is_number('given', dtype)}"
        for dtype in ("int", "bigint", "double")
    )
    is_valid = f"given IS NULL OR CASE kind {numeric_checks} ELSE true END"
    validity_flags = f"zip_with(_values, array({literals(schema.values())}), (given, kind) -> {is_valid})"
    problem_expr = f"""CASE WHEN NOT _header_ok THEN 'bad_header' WHEN size(fields) > {len(schema)} THEN 'extra_fields'
        WHEN array_contains({validity_flags}, false) THEN 'bad_number' END"""
    cast_exprs = [
        f"IF(problem IS NULL, try_cast(get(_values, {index}) AS {dtype}), NULL) AS {quoted(name)}"
        for index, (name, dtype) in enumerate(schema.items())
    ]
    return (
        records_df.selectExpr(
            "*",
            f"transform(fields, field -> {csv_text.null_if_missing('field')}) AS _values",
        )
        .selectExpr("*", f"{problem_expr} AS problem")
        .selectExpr("* EXCEPT (_header_ok, _values)", *cast_exprs)
    )


def infer_column_types(chunks_df: DataFrame) -> DataFrame:
    """Infer the type ('integer', 'float' or 'text') and count the missing values of each column in each file.

    As in pandas, integer columns with missing values are floats, as are non-empty columns with only missing values.
    """
    with_width_df = chunks_df.selectExpr(
        "*", f"size({csv_text.fields('header')}) AS _width"
    )
    cells_df = (
        parse_raw_records(with_width_df)
        .selectExpr(
            "file_name",
            "record_no = 1 AS is_header",
            "posexplode(transform(sequence(0, _width - 1), index -> get(fields, index))) AS (_index, field)",
        )
        .selectExpr(
            "*", f"IF(is_header, NULL, {csv_text.null_if_missing('field')}) AS given"
        )
    )
    counts_df = cells_df.groupBy(
        "file_name", "_index", F.expr("IF(is_header, field, NULL) AS column_name")
    ).agg(
        F.expr("count_if(NOT is_header) AS n_records"),
        F.expr("count(given) AS n_present"),
        F.expr(f"count_if({csv_text.is_number('given', 'bigint')}) AS n_integers"),
        F.expr(f"count_if({csv_text.is_number('given', 'double')}) AS n_numbers"),
    )
    # Aggregate the name in a second step, so the large aggregation has no string buffer and can use HashAggregate.
    column_stats_df = counts_df.groupBy("file_name", "_index").agg(
        F.expr("max(column_name) AS column_name"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_records", "n_present", "n_integers", "n_numbers")
        ),
    )
    inferred_type = """CASE WHEN n_records = 0 OR n_numbers < n_present THEN 'text'
        WHEN n_integers = n_records THEN 'integer' ELSE 'float' END"""
    return column_stats_df.selectExpr(
        "file_name",
        "_index + 1 AS position",
        "column_name",
        f"{inferred_type} AS inferred_type",
        "n_present",
        "n_records - n_present AS n_missing",
    )


def fill_empty_fields(chunks_df: DataFrame) -> DataFrame:
    """Rewrite each chunk as the `content` of a standalone CSV file with a header, filling empty fields with 0."""
    filled_fields = (
        f"transform({csv_text.fields('record')}, given -> IF(given = '', '0', given))"
    )
    text_with_header = "IF(records_before > 0, concat(header, '\\n', text), text)"
    # In unquoted records, adjacent commas mark an empty field. Replace twice: one pass skips overlapping matches.
    filled_unquoted = "btrim(replace(replace(concat(',', record, ','), ',,', ',0,'), ',,', ',0,'), ',')"
    is_unquoted = """NOT contains(record, '"')"""
    line = f"IF({is_unquoted}, concat({filled_unquoted}, '\\n'), {csv_text.format_record(filled_fields)})"
    lines = f"transform({csv_text.split_records(text_with_header)}, record -> {line})"
    return chunks_df.selectExpr(
        "file_name", "part_no", f"array_join({lines}, '') AS content"
    )
