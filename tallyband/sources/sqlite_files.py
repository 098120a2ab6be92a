"""Readers for SQLite exports, which are opened read-only on executors.

``list_tables``, ``preview_tables`` and ``read_table`` take a DataFrame of many small files. ``scan_sqlite`` reads large
files from storage, splitting each into rowid or primary key ranges.
"""

import math
import shutil
import sqlite3
import tempfile
from collections import deque
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import chain, islice, pairwise
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    inline_outer,
    lit,
    mode,
    pmod,
    sort_array,
)
from pyspark.sql.types import ArrayType, StructType

from tallyband.sources.csv_files import PREVIEW_SCHEMA
from tallyband.sources.files import (
    BATCH_BYTES,
    list_folder,
    flat_map_rows,
    flat_map_files,
    schema_from_rows,
)
from tallyband.sources.stores import Location
from tallyband.workspace import materialize

# SQLite storage classes compatible with each Spark type.
STORAGE_CLASSES = {
    "bigint": ["integer"],
    "double": ["integer", "real"],
    "string": ["text"],
    "binary": ["blob"],
}

# Maps substrings of a declared SQLite type to Spark types. The first match takes precedence.
DECLARED_TYPES = {
    "INT": "bigint",
    **dict.fromkeys(["CHAR", "CLOB", "TEXT"], "string"),
    "BLOB": "binary",
    **dict.fromkeys(["REAL", "FLOA", "DOUB", "NUMERIC", "DECIMAL"], "double"),
    "BOOL": "bigint",
}

# The header bytes that store the journal mode, and their two values. In-memory databases cannot use WAL.
JOURNAL_BYTES = slice(18, 20)
WRITE_AHEAD_LOG = b"\x02\x02"
ROLLBACK_JOURNAL = b"\x01\x01"

# Aliases for the rowid. A column with one of these names shadows only that alias.
ROW_ID_NAMES = ("_rowid_", "rowid", "oid")

ROWS_PER_CHUNK = 4096
CHUNKS_PER_BATCH = 32
ROWS_PER_RANGE = 1_000_000

# Corruption raises either a database error or a failure to decode SQLite's error message.
UNREADABLE = (sqlite3.Error, UnicodeDecodeError)


def _connect(address: str) -> sqlite3.Connection:
    conn = sqlite3.connect(address, uri=True)
    conn.text_factory = lambda raw: raw.decode(errors="replace")
    return conn


def _open_bytes(data: bytes | None) -> closing[sqlite3.Connection]:
    if not data:
        raise sqlite3.DatabaseError("file is empty")
    if data[JOURNAL_BYTES] == WRITE_AHEAD_LOG:
        data = bytearray(data)
        data[JOURNAL_BYTES] = ROLLBACK_JOURNAL
    conn = _connect(":memory:")
    conn.deserialize(data)
    return closing(conn)


@contextmanager
def _open_stored(location: Location, address: str) -> Iterator[sqlite3.Connection]:
    """Open a database read-only. Remote files are streamed to a temp file, as SQLite needs local access to read pages."""
    filesystem, _ = location.connect()
    if isinstance(filesystem, fs.LocalFileSystem):
        with closing(_connect(f"{Path(address).as_uri()}?mode=ro")) as conn:
            yield conn
        return
    with tempfile.NamedTemporaryFile(prefix="tallyband-", suffix=".db") as temp_file:
        with filesystem.open_input_file(address) as remote_file:
            shutil.copyfileobj(remote_file, temp_file, BATCH_BYTES)
        temp_file.flush()
        with closing(_connect(f"{Path(temp_file.name).as_uri()}?immutable=1")) as conn:
            yield conn


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _list_tables(conn: sqlite3.Connection) -> list[str]:
    return [
        name
        for object_type, name in conn.execute("SELECT type, name FROM sqlite_schema")
        if object_type == "table"
    ]


def _get_column_names(conn: sqlite3.Connection, table: str) -> set[str]:
    return {
        name
        for (name,) in conn.execute("SELECT name FROM pragma_table_xinfo(?)", [table])
    }


def _row_schema(schema: StructType) -> StructType:
    unsupported = [
        field.name
        for field in schema
        if field.dataType.simpleString() not in STORAGE_CLASSES
    ]
    if unsupported:
        raise ValueError(
            f"SQLite columns are read as {', '.join(STORAGE_CLASSES)}; not so {', '.join(unsupported)}"
        )
    return StructType(list(schema)).add("bad_values", "integer")


def _build_typed_select(
    conn: sqlite3.Connection, table: str, schema: StructType
) -> str:
    """Build a type-checked SELECT for ``schema`` plus ``bad_values``, since SQLite allows any type in any column."""
    table_columns = _get_column_names(conn, table)
    projections = []
    mismatch_exprs = ["0"]
    for field in schema:
        column = (
            _quote_identifier(field.name) if field.name in table_columns else "NULL"
        )
        storage_classes = STORAGE_CLASSES[field.dataType.simpleString()]
        type_check = (
            f"typeof({column}) IN ('null', {', '.join(map(repr, storage_classes))})"
        )
        projections.append(
            f"CASE WHEN {type_check} THEN CAST({column} AS {storage_classes[-1]}) END"
        )
        mismatch_exprs.append(f"(NOT {type_check})")
    return f"SELECT {', '.join(projections)}, {' + '.join(mismatch_exprs)} FROM {_quote_identifier(table)}"


def list_tables(files_df: DataFrame) -> DataFrame:
    """Return one row per file and ``table_name``. An unreadable file yields one row with the error in ``problem``."""

    def read_table_names(_path: str, data: bytes | None) -> list[tuple]:
        try:
            with _open_bytes(data) as conn:
                return [(name, None) for name in _list_tables(conn)]
        except UNREADABLE as error:
            return [(None, f"unreadable: {error}")]

    schema = "table_name string, problem string"
    return flat_map_files(
        files_df.select("file_path", "file_bytes"),
        schema,
        read_table_names,
        ROWS_PER_CHUNK,
    )


def preview_tables(files_df: DataFrame, rows: int) -> DataFrame:
    """Return each table's column names, row count and first ``rows`` rows as strings, or the file's ``problem``."""

    def format_value(value: object) -> str | None:
        return (
            value.hex().upper()
            if isinstance(value, bytes)
            else value if value is None else str(value)
        )

    def preview_table(conn: sqlite3.Connection, table: str) -> tuple:
        (row_count,) = conn.execute(
            f"SELECT count(*) FROM {_quote_identifier(table)} NOT INDEXED"
        ).fetchone()
        cursor = conn.execute(
            f"SELECT * FROM {_quote_identifier(table)} LIMIT ?", [rows]
        )
        column_names = [column[0] for column in cursor.description]
        return (
            table,
            column_names,
            row_count,
            [list(map(format_value, row)) for row in cursor],
            None,
        )

    def preview_file(_path: str, data: bytes | None) -> list[tuple]:
        try:
            with _open_bytes(data) as conn:
                return [preview_table(conn, table) for table in _list_tables(conn)]
        except UNREADABLE as error:
            return [(None, None, None, None, f"unreadable: {error}")]

    return flat_map_files(
        files_df.select("file_path", "file_bytes"),
        PREVIEW_SCHEMA,
        preview_file,
        CHUNKS_PER_BATCH,
    )


def _to_spark_type(declared_type: str) -> str:
    """Map a declared column type to a Spark type using SQLite's type affinity rules, defaulting to string."""
    return next(
        (
            spark_type
            for keyword, spark_type in DECLARED_TYPES.items()
            if keyword in declared_type.upper()
        ),
        "string",
    )


def read_declared_schema(files_df: DataFrame, table: str) -> StructType:
    """Merge the files' schemas for ``table``, using each column's most common type and ordering by average position."""

    def read_columns(_path: str, data: bytes | None) -> list[tuple]:
        try:
            with _open_bytes(data) as conn:
                columns = conn.execute(
                    "SELECT name, type, cid FROM pragma_table_xinfo(?)", [table]
                ).fetchall()
                is_table = table in _list_tables(conn)
        except UNREADABLE:
            return []
        return [
            (name, _to_spark_type(declared_type), position)
            for name, declared_type, position in columns
            if is_table
        ]

    declared_df = flat_map_files(
        files_df, "name string, type string, position int", read_columns, ROWS_PER_CHUNK
    )
    columns_df = declared_df.groupBy("name").agg(
        mode("type", deterministic=True), avg("position").alias("position")
    )
    return schema_from_rows(columns_df.orderBy("position", "name").drop("position"))


def read_table(files_df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Read ``table`` from each file as chunks of ``rows``, or report its ``problem``. Reads are all-or-nothing per file.

    Columns are matched by name, and missing columns are null. Values with a mismatched type also become null and are
    counted in the row's ``bad_values``.
    """

    def read_chunks(_path: str, data: bytes | None) -> Iterator[tuple]:
        try:
            with _open_bytes(data) as conn:
                if table not in _list_tables(conn):
                    yield None, f"no table named {table}"
                    return
                query = _build_typed_select(conn, table, schema)
                cursor = conn.execute(query)
                first_chunk = cursor.fetchmany(ROWS_PER_CHUNK)
                # Scan multi-chunk tables to the end first, to detect corruption before yielding any rows.
                if deque(cursor, maxlen=1):
                    yield from _fetch_chunks(conn.execute(query))
                elif first_chunk:
                    yield first_chunk, None
        except UNREADABLE as error:
            yield None, f"unreadable: {error}"

    return flat_map_files(
        files_df.select("file_path", "file_bytes"),
        _chunk_schema(schema),
        read_chunks,
        CHUNKS_PER_BATCH,
    )


def _chunk_schema(schema: StructType) -> StructType:
    return (
        StructType()
        .add("rows", ArrayType(_row_schema(schema)))
        .add("problem", "string")
    )


def _fetch_chunks(cursor: sqlite3.Cursor) -> Iterator[tuple]:
    return ((rows, None) for rows in iter(lambda: cursor.fetchmany(ROWS_PER_CHUNK), []))


def _exact_real_sql(value: float) -> str:
    """Return an exact SQL expression for ``value`` using powers of two, since SQLite may round decimal literals."""
    if math.isinf(value):
        return "9e999" if value > 0 else "-9e999"
    mantissa, exponent = math.frexp(value)
    steps, remainder = divmod(abs(exponent - 53), 62)
    terms = [int(mantissa * 2**53), 2**remainder, *[2**62] * steps]
    return f"(1.0 * {(' * ' if exponent > 53 else ' / ').join(map(str, terms))})"


def _key_range_predicates(
    conn: sqlite3.Connection, table: str, rows_per_range: int
) -> Iterator[str]:
    """Yield predicates that split a WITHOUT ROWID table at every ``rows_per_range``-th primary key.

    Each predicate combines equality on a key prefix with a range on the next column, so SQLite can use an index seek
    regardless of sort direction or collation. One range of a composite key may therefore need several predicates.
    """
    primary_key = conn.execute(
        "SELECT part.name, part.coll, part.desc FROM pragma_index_list(?) AS own, pragma_index_xinfo(own.name) AS part"
        " WHERE own.origin = 'pk' AND part.key ORDER BY part.seqno",
        [table],
    ).fetchall()
    collations = [
        f"COLLATE {_quote_identifier(collation)}" for _, collation, _ in primary_key
    ]
    columns = [
        f"{_quote_identifier(name)} {collation}"
        for (name, _, _), collation in zip(primary_key, collations)
    ]
    after_ops, before_ops, directions = zip(
        *[
            ("<", ">", "DESC") if is_desc else (">", "<", "ASC")
            for _, _, is_desc in primary_key
        ]
    )
    last_index = len(primary_key) - 1

    def keys_differ_at(start: list[str], end: list[str], i: int) -> bool:
        return conn.execute(
            f"SELECT {start[i]} != {end[i]} {collations[i]}"
        ).fetchone()[0]

    def build_predicate(prefix: list[str], *bounds: str) -> str:
        equalities = [f"{column} = {value}" for column, value in zip(columns, prefix)]
        return " AND ".join(
            equalities + [f"{columns[len(prefix)]} {bound}" for bound in bounds]
        )

    # Encode text as blob literals, since it may contain invalid byte sequences or NUL bytes.
    literals = ", ".join(
        f"CASE typeof({column}) WHEN 'real' THEN {column}"
        f" WHEN 'text' THEN '+CAST(' || quote(CAST({column} AS BLOB)) || ' AS TEXT)' ELSE quote({column}) END"
        for column in columns
    )
    order_by = ", ".join(map(" ".join, zip(columns, directions)))
    split_keys = islice(
        conn.execute(
            f"SELECT {literals} FROM {_quote_identifier(table)} ORDER BY {order_by}"
        ),
        0,
        None,
        rows_per_range,
    )
    boundaries = (
        [_exact_real_sql(value) if isinstance(value, float) else value for value in row]
        for row in split_keys
    )
    for start, end in pairwise(chain(boundaries, [None])):
        first_diff = (
            next(
                (i for i in range(last_index) if keys_differ_at(start, end, i)),
                last_index,
            )
            if end
            else 0
        )
        for i in range(first_diff, last_index + 1):
            lower_bound = f"{after_ops[i]}{'=' if i == last_index else ''} {start[i]}"
            if not end:
                yield build_predicate(start[:i], lower_bound)
            elif i == first_diff:
                yield build_predicate(
                    start[:i], lower_bound, f"{before_ops[i]} {end[i]}"
                )
            else:
                yield build_predicate(start[:i], lower_bound)
                yield build_predicate(end[:i], f"{before_ops[i]} {end[i]}")


def _row_range_predicates(
    conn: sqlite3.Connection, table: str, rows_per_range: int
) -> Iterator[str]:
    """Yield predicates that split a table into ranges of at most ``rows_per_range`` rows, for any key distribution."""
    (without_rowid,) = conn.execute(
        "SELECT wr FROM pragma_table_list(?)", [table]
    ).fetchone()
    if without_rowid:
        yield from _key_range_predicates(conn, table, rows_per_range)
        return
    column_names = set(map(str.lower, _get_column_names(conn, table)))
    row_id = next((name for name in ROW_ID_NAMES if name not in column_names), None)
    if row_id is None:
        yield "TRUE"
        return
    seek_query = f"SELECT {row_id} FROM {_quote_identifier(table)} WHERE {row_id} >= ? ORDER BY {row_id} LIMIT 1 OFFSET ?"
    start = conn.execute(seek_query, [-(2**63), 0]).fetchone()
    while start:
        end = conn.execute(seek_query, [*start, rows_per_range]).fetchone()
        yield f"{row_id} >= {start[0]}" + (f" AND {row_id} < {end[0]}" if end else "")
        start = end


def scan_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Read ``table`` from one ``.db`` file or all such files under a directory, typed as in :func:`read_table`.

    Multiple tasks read the same file, each opening it once; remote files are first copied to the task's local disk.
    A file that lacks the table or is unreadable during range planning yields one row with the error in ``problem``.
    Corruption found later fails the job, since the file's other ranges could be mistaken for a complete result.
    """
    if rows_per_range < 1:
        raise ValueError("rows_per_range must be positive")
    location = Location.of(spark, path)

    def plan_ranges(address: str) -> list[tuple]:
        try:
            with _open_stored(location, address) as conn:
                if table not in _list_tables(conn):
                    return [(None, f"no table named {table}")]
                return [
                    (predicate, None)
                    for predicate in _row_range_predicates(conn, table, rows_per_range)
                ]
        except UNREADABLE as error:
            return [(None, f"unreadable: {error}")]

    def read_ranges(
        address: str, predicates: list[str], error_message: str | None
    ) -> Iterator[tuple]:
        if error_message:
            yield None, error_message
            return
        with _open_stored(location, address) as conn:
            query = _build_typed_select(conn, table, schema)
            for predicate in predicates:
                yield from _fetch_chunks(conn.execute(f"{query} WHERE {predicate}"))

    cores = spark.sparkContext.defaultParallelism
    file_columns = ["file_path", "address"]
    files_df = (
        list_folder(spark, path)
        .filter(col("file_path").endswith(".db"))
        .repartition(cores, "address")
    )
    ranges_df = materialize(
        flat_map_rows(
            files_df,
            ["address"],
            file_columns,
            "condition string, problem string",
            plan_ranges,
            1024,
        ),
        "ranges",
    )
    # On remote storage, using more tasks than cores would only download the same files again.
    num_tasks = (
        max(cores, ranges_df.count() * rows_per_range // ROWS_PER_RANGE)
        if location.uri.startswith("file:")
        else cores
    )
    task_id = pmod(F.hash("address", "condition"), lit(num_tasks)).alias("task")
    task_ranges_df = ranges_df.groupBy(*file_columns, "problem", task_id).agg(
        sort_array(collect_list("condition")).alias("conditions")
    )
    partitioned_df = task_ranges_df.repartitionById(num_tasks, "task")
    input_columns = ["address", "conditions", "problem"]
    chunks_df = flat_map_rows(
        partitioned_df,
        input_columns,
        ["file_path"],
        _chunk_schema(schema),
        read_ranges,
        CHUNKS_PER_BATCH,
    )
    return chunks_df.select("file_path", inline_outer("rows"), "problem")
