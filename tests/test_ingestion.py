"""Tests for CSV and SQLite ingestion. All files built here, including the corrupt ones, are synthetic."""

import csv
import datetime as dt
import io
import random
import sqlite3
from contextlib import closing

import pytest
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tallyband.plans.ingest import exports, queries
from tallyband.sources import csv_files, outcomes, sqlite_files
from tallyband.sources.files import open_files, open_pieces
from tallyband.sources.literal import create_literal_df
from tallyband.sources.stores import Location
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.rows import create_files_df

ROOMS_SCHEMA = "id bigint, title string, price double"


def build_sqlite_database(script: str) -> bytes:
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(script)
        return connection.serialize()


def build_rooms_sql(row_count: int) -> str:
    return f"""CREATE TABLE rooms (id INTEGER PRIMARY KEY, title TEXT);
        WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < {row_count})
        INSERT INTO rooms SELECT i * i * i - 100, 'room' FROM n;"""


def set_aside(spark, table_path: str):
    return spark.read.parquet(f"{table_path}/row_status=set_aside").select(
        "file_path", "set_aside_for"
    )


def test_open_files_reads_directory_recursively(spark, tmp_path):
    files = {
        "a b/c+d%20.csv": b"x",
        "empty.db": b"",
        "day=1/deep/er.png": b"y",
        "_a/.b/_c": b"z",
    }
    for name, data in files.items():
        (tmp_path / "the root" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "the root" / name).write_bytes(data)
    assert_same_rows(open_files(spark, f"{tmp_path}/the root/"), files.items())


def test_csv_columns_are_mapped_by_per_file_header(spark, out):
    long_text = "x" * 200_000
    files = {
        "a.csv": (
            'id,name,open,since\r\n1," a, ""b""\r\nc\\",TRUE,2024-02-29\r\n\r\n2,,yes,2025-02-29\r\n3,short\r\n'
        ).encode("utf-8-sig"),
        "b.csv": f"\nname,extra,id\n บ้าน ,?,+4\n{long_text},?, 5\n1,2,3,4".encode(),
        "header only.csv": b"id\n",
        "empty.csv": b"",
        "lost.csv": None,
        "other.txt": b"id\n9\n",
    }
    result_df = exports.ingest_csv(
        create_files_df(spark, files),
        "id bigint, name string, open boolean, since date",
        out,
    )
    expected = [
        ("a.csv", 1, ' a, "b"\r\nc\\', True, dt.date(2024, 2, 29)),
        ("a.csv", 2, None, None, None),
        ("b.csv", 4, " บ้าน ", None, None),
        ("b.csv", None, long_text, None, None),
    ]
    assert_same_rows(result_df, expected)
    quarantined_df = set_aside(spark, out).select(
        "file_path", "set_aside_for.record_no", "set_aside_for.fields"
    )
    assert_same_rows(
        quarantined_df,
        [("a.csv", 3, ["3", "short"]), ("b.csv", 3, ["1", "2", "3", "4"])],
    )


def test_schema_inference_widens_types_across_files(spark, out):
    large_csv = (
        b"whole,real,flag,day,padded,blank\n"
        + b"1,2,true,2025-01-01,3,\n" * 2500
        + b"x,short\n"
    )
    small_csv = b"padded,real,flag,big\n 3,1e3,FALSE,9223372036854775808\n,,,"
    files_df = create_files_df(
        spark, {"a.csv": large_csv, "b.csv": small_csv, "c.csv": b"whole,unused"}
    )
    expected = [
        ("whole", "bigint", 2, 2500, 0),
        ("real", "double", 2, 2501, 1),
        ("flag", "boolean", 2, 2501, 1),
        ("day", "date", 1, 2500, 0),
        ("padded", "string", 2, 2501, 1),
        ("blank", "string", 1, 0, 2500),
        ("big", "double", 1, 1, 1),
        ("unused", "string", 1, 0, 0),
    ]
    assert_same_rows(csv_files.infer_csv_schema(files_df), expected)
    assert sorted(exports.ingest_csv(files_df, None, out).dtypes[1:]) == sorted(
        column[:2] for column in expected
    )
    assert collect_sorted_rows(
        set_aside(spark, out).select("set_aside_for.record_no")
    ) == [(2501,)]


def test_scan_csv_infers_types_and_reads_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,name,price\n1,"a, ""b""\nc",1.5\n2,,\n')
    result_df = csv_files.scan_csv(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("price", "double"),
    ]
    assert_same_rows(result_df, [(1, 'a, "b"\nc', 1.5), (2, None, None)])


@pytest.fixture
def databases(spark):
    large_db = build_sqlite_database(build_rooms_sql(9000))
    files = {
        "mixed.db": build_sqlite_database(
            """CREATE TABLE rooms (price NUMERIC, title, id INTEGER PRIMARY KEY AUTOINCREMENT);
            INSERT INTO rooms VALUES (7, ' a\nb ', 1), ('free', x'00', 2), (NULL, '', 9223372036854775807);
            CREATE TABLE "guest ""notes" (note); CREATE VIEW cheap AS SELECT * FROM rooms;"""
        ),
        "no ids.db": build_sqlite_database(
            "CREATE TABLE rooms (id INTEGER PRIMARY KEY) WITHOUT ROWID; INSERT INTO rooms VALUES (5), (1.5);"
        ),
        "view.db": build_sqlite_database("CREATE VIEW rooms AS SELECT 1 AS id;"),
        "damaged.db": large_db[:-4096] + b"\xff" * 4096,
        "text.db": b"transfer stopped\n" * 40,
        "empty.db": b"",
        "lost.db": None,
        "other.sqlite": large_db,
    }
    return create_files_df(spark, files)


def test_ingest_sqlite_counts_type_mismatches(spark, databases, out):
    expected = [
        ("mixed.db", 1, " a\nb ", 7.0, 0),
        ("mixed.db", 2, None, None, 2),
        ("mixed.db", 2**63 - 1, "", None, 0),
        ("no ids.db", 5, None, None, 0),
        ("no ids.db", None, None, None, 1),
    ]
    assert_same_rows(
        exports.ingest_sqlite(databases, "rooms", ROOMS_SCHEMA, out), expected
    )
    errors = dict(collect_sorted_rows(set_aside(spark, out)))
    assert errors.pop("view.db") == "no table named rooms"
    assert errors.keys() == {"damaged.db", "text.db", "empty.db", "lost.db"}
    assert all(error.startswith("unreadable") for error in errors.values())


def test_list_source_tables_returns_raw_sqlite_table_names(spark, databases, out):
    tables = [
        ("mixed.db", name) for name in ("rooms", "sqlite_sequence", 'guest "notes')
    ]
    assert_same_rows(
        exports.list_source_tables(databases, out),
        [*tables, ("no ids.db", "rooms"), ("damaged.db", "rooms")],
    )
    assert dict(collect_sorted_rows(set_aside(spark, out))).keys() == {
        "text.db",
        "empty.db",
        "lost.db",
    }


def test_ingest_sqlite_infers_schema(databases, out):
    dtypes = dict(exports.ingest_sqlite(databases, "rooms", None, out).dtypes)
    assert dtypes == {
        "file_path": "string",
        "id": "bigint",
        "title": "string",
        "price": "double",
        "bad_values": "int",
    }


def test_scan_sqlite_partitions_by_range_without_modifying_files(spark, tmp_path):
    files = {
        "large?.db": build_sqlite_database(build_rooms_sql(100)),
        "keyed.db": build_sqlite_database(
            "CREATE TABLE rooms (id PRIMARY KEY) WITHOUT ROWID; INSERT INTO rooms VALUES (5);"
        ),
        "vacant.db": build_sqlite_database("CREATE TABLE rooms (id);"),
        "other.db": build_sqlite_database("CREATE TABLE halls (id);"),
        "damaged.db": build_sqlite_database(build_rooms_sql(9000))[:-4096]
        + b"\xff" * 4096,
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    result_df = sqlite_files.scan_sqlite(
        spark, str(tmp_path), "rooms", StructType.fromDDL(ROOMS_SCHEMA), 7
    )
    expected = [
        ("keyed.db", 5, None, None, 0),
        *[("large?.db", n**3 - 100, "room", None, 0) for n in range(1, 101)],
    ]
    assert_same_rows(result_df.filter("problem IS NULL").drop("problem"), expected)
    assert_same_rows(
        result_df.filter("problem IS NOT NULL").select("file_path"),
        [("other.db",), ("damaged.db",)],
    )
    assert (
        result_df.filter("title = 'room'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == files


def test_remote_sqlite_file_is_fetched_once_per_task(spark, tmp_path, monkeypatch):
    log_path = tmp_path / "fetches.txt"

    class LoggingFileSystem(fs.SubTreeFileSystem):
        def open_input_file(self, path):
            with log_path.open("a") as file:
                file.write(f"{TaskContext.get().taskAttemptId()}\n")
            return super().open_input_file(path)

    class FakeRemoteLocation(Location):
        def connect(self):
            return LoggingFileSystem("/", fs.LocalFileSystem()), str(tmp_path)

    monkeypatch.setattr(sqlite_files, "Location", FakeRemoteLocation)
    monkeypatch.setattr(
        FakeRemoteLocation,
        "of",
        lambda _spark, _path: FakeRemoteLocation("remote://rooms"),
    )
    with closing(sqlite3.connect(tmp_path / "large.db")) as connection:
        connection.executescript(f"PRAGMA journal_mode = WAL; {build_rooms_sql(100)}")
    result_df = sqlite_files.scan_sqlite(
        spark, str(tmp_path), "rooms", StructType.fromDDL(ROOMS_SCHEMA), 3
    )
    assert_same_rows(result_df.select("id"), [(n**3 - 100,) for n in range(1, 101)])
    fetch_task_ids = log_path.read_text().split()
    assert (
        2
        < len(fetch_task_ids)
        == len(set(fetch_task_ids))
        <= spark.sparkContext.defaultParallelism + 1
    )


@pytest.mark.parametrize("encoding", ["UTF-8", "UTF-16le"])
@pytest.mark.parametrize(
    "definition",
    [
        "(id, a, b, PRIMARY KEY (a)) WITHOUT ROWID",
        "(id, a, b, PRIMARY KEY (a COLLATE NOCASE DESC, b, id DESC)) WITHOUT ROWID",
        "(id, a REAL, b TEXT COLLATE RTRIM, PRIMARY KEY (b, a DESC)) WITHOUT ROWID",
        "(id, _ROWID_, rowid)",
    ],
)
def test_range_predicates_cover_each_row_once_for_any_key(definition, encoding):
    values = [
        -(2**63),
        2**63 - 1,
        1,
        1.0,
        0.0,
        0.3,
        0.1 + 0.2,
        5e-324,
        1.7e308,
        float("inf"),
        -float("inf"),
    ]
    values += ["", "1", "a", "A", "a ", "a\0b", "it's", "é", b"", b"\xff"]
    rows = [
        (row_id, *pair)
        for row_id, pair in enumerate((a, b) for a in values for b in values)
    ]
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.executescript(
            f"PRAGMA encoding = '{encoding}'; CREATE TABLE rooms {definition}"
        )
        connection.executemany("INSERT OR IGNORE INTO rooms VALUES (?, ?, ?)", rows)
        connection.execute("INSERT INTO rooms VALUES (-1, CAST(X'80d8' AS TEXT), 0)")
        for range_size in (1, 7, 50):
            statements = [
                f"SELECT id FROM rooms WHERE {predicate}"
                for predicate in sqlite_files._row_range_predicates(
                    connection, "rooms", range_size
                )
            ]
            partitions = [connection.execute(sql).fetchall() for sql in statements]
            assert sorted(
                row for partition in partitions for row in partition
            ) == sorted(connection.execute("SELECT id FROM rooms"))
            assert max(map(len, partitions)) <= range_size
            assert all(
                "SEARCH"
                in connection.execute(f"EXPLAIN QUERY PLAN {sql}").fetchone()[3]
                for sql in statements
            )


def test_ingest_sqlite_reads_all_chunks(spark, out):
    result_df = exports.ingest_sqlite(
        create_files_df(spark, {"a.db": build_sqlite_database(build_rooms_sql(9000))}),
        "rooms",
        ROOMS_SCHEMA,
        out,
    )
    assert_same_rows(result_df.select("id"), [(n**3 - 100,) for n in range(1, 9001)])


def test_bare_carriage_return_is_not_a_record_delimiter(spark, out):
    files_df = create_files_df(
        spark, {"a.csv": b'id,name\r\n3,left\rright\n4,"a\rb\r\n"\n5,end\r\r\n6,\r'}
    )
    expected = [(3, "left\rright"), (4, "a\rb\r\n"), (5, "end\r"), (6, "\r")]
    assert_same_rows(
        exports.ingest_csv(files_df, None, out).drop("file_path"), expected
    )


def test_interrupted_ingestion_can_be_rerun(spark, out, monkeypatch):
    def write_then_interrupt(*args):
        original_write(*args)
        raise InterruptedError

    original_write = outcomes.replace_partitions
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(outcomes, "replace_partitions", write_then_interrupt)
        exports.ingest_csv(
            create_files_df(spark, {"a.csv": b"id\n1\n2,3"}), "id bigint", out
        )
    result_df = exports.ingest_csv(
        create_files_df(spark, {"a.csv": b"id\n1\n2"}), "id bigint", out
    )
    assert_same_rows(result_df, [("a.csv", 1), ("a.csv", 2)])
    assert set_aside(spark, out).isEmpty()


def test_previews_show_raw_values(spark, databases, out):
    csv_files_df = create_files_df(
        spark, {"a.csv": "x,y\n1,\nshort\n3,4\n5,6".encode("utf-8-sig"), "b.csv": b""}
    )
    previews_df = exports.preview_source_tables(
        databases.union(csv_files_df), out, rows=2
    )
    expected = [
        (
            "mixed.db",
            "rooms",
            ["price", "title", "id"],
            3,
            [["7", " a\nb ", "1"], ["free", "00", "2"]],
        ),
        (
            "mixed.db",
            "sqlite_sequence",
            ["name", "seq"],
            1,
            [["rooms", str(2**63 - 1)]],
        ),
        ("mixed.db", 'guest "notes', ["note"], 0, []),
        ("no ids.db", "rooms", ["id"], 2, [["1.5"], ["5"]]),
        ("a.csv", "csv", ["x", "y"], 3, [["1", None], ["3", "4"]]),
    ]
    assert_same_rows(previews_df, expected)
    assert dict(collect_sorted_rows(set_aside(spark, out))).keys() == {
        "damaged.db",
        "text.db",
        "empty.db",
        "lost.db",
        "b.csv",
    }


def test_ingest_large_csv_is_independent_of_chunk_boundaries(spark, out):
    rng = random.Random(0)
    tokens = ['"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é", '"x,\ny"', "\ufeff"]
    header = '\ufeff"one\n",two\r\n'
    files = {
        f"{n}.csv": (header + "".join(rng.choices(tokens, k=80))).encode()
        for n in range(60)
    }
    chunks = [
        (path, len(data), offset, data[offset : offset + chunk_size])
        for chunk_size, (path, data) in enumerate(files.items(), start=1)
        for offset in range(0, len(data), chunk_size)
    ]
    chunks += [
        ("gap.csv", 4, 0, b"a\n"),
        ("twice.csv", 4, 0, b"a\n"),
        ("twice.csv", 4, 0, b"a\n"),
    ]
    chunks_df = create_literal_df(
        spark,
        chunks,
        "file_path string, file_size long, piece_offset long, piece_bytes binary",
    )
    expected_df = exports.ingest_csv(
        create_files_df(spark, files), None, f"{out}/whole"
    )
    assert expected_df.count() > 100
    assert_same_rows(
        exports.ingest_large_csv(chunks_df.repartition(5), f"{out}/cut"), expected_df
    )
    quarantined_dfs = [
        set_aside(spark, f"{out}/{name}").select("file_path", "set_aside_for.*")
        for name in ("cut", "whole")
    ]
    incomplete = [
        (path, "incomplete file", None, None, None) for path in ("gap.csv", "twice.csv")
    ]
    assert_same_rows(
        quarantined_dfs[0], collect_sorted_rows(quarantined_dfs[1]) + incomplete
    )


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,note\n" + "".join(f'{n},"line\n{n},x"\n' for n in range(2000))
    )
    chunks_df = open_pieces(spark, str(tmp_path / "a.csv"), piece_bytes=1000)
    assert chunks_df.selectExpr("spark_partition_id()").distinct().count() > 1
    result_df = exports.ingest_large_csv(chunks_df, str(tmp_path / "table"))
    assert_same_rows(result_df, [("a.csv", n, f"line\n{n},x") for n in range(2000)])


def test_ingest_sqlite_reads_wal_mode_database(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "logged.db")) as connection:
        connection.executescript(f"PRAGMA journal_mode = WAL; {build_rooms_sql(3)}")
    assert (
        exports.ingest_sqlite(
            open_files(spark, str(tmp_path)), "rooms", ROOMS_SCHEMA, f"{tmp_path}/_out"
        ).count()
        == 3
    )


def source_files(data_dir: str, suffix: str) -> list[tuple]:
    return collect_sorted_rows(
        run_sql(
            f"FROM source_files WHERE file_path LIKE '%{suffix}' AND octet_length(file_bytes) > 0",
            data_dir,
        )
    )


def test_store_ingestion_matches_stdlib_csv_reader(spark, medium_dir):
    stores = [
        (path, store)
        for path, data in source_files(medium_dir, ".csv")
        for store in csv.DictReader(io.StringIO(data.decode("utf-8-sig"), newline=""))
        if None not in store and None not in store.values()
    ]
    expected = [
        (path, int(store["store_id"]), store["store_name"] or None)
        for path, store in stores
    ]
    assert_same_rows(
        queries.ingest_csv_stores(spark, medium_dir).select(
            "file_path", "store_id", "store_name"
        ),
        expected,
    )
    for column in queries.infer_csv_schema(spark, medium_dir).collect():
        assert column.filled_values == sum(
            bool(store.get(column.column_name)) for _, store in stores
        )


def test_listing_ingestion_matches_direct_sqlite_queries(spark, medium_dir):
    tables, listings = [], []
    for path, data in source_files(medium_dir, ".db"):
        if data.startswith(b"SQLite"):
            with closing(sqlite3.connect(":memory:")) as connection:
                connection.deserialize(data)
                tables += connection.execute(
                    "SELECT ?, name FROM sqlite_schema WHERE type = 'table'", [path]
                )
                if (path, "listings") in tables:
                    listings += connection.execute(
                        "SELECT ?, listing_id, title FROM listings", [path]
                    )
    assert_same_rows(queries.list_source_tables(spark, medium_dir), tables)
    assert_same_rows(
        queries.ingest_sqlite_listings(spark, medium_dir).select(
            "file_path", "listing_id", "title"
        ),
        listings,
    )


def test_ingest_large_csv_matches_stdlib_csv_reader(spark, medium_dir):
    csv.field_size_limit(2**30)
    chunks_sql = "SELECT file_path, max(file_size), list(piece_bytes ORDER BY piece_offset) FROM large_files GROUP BY 1"
    files = {
        path: b"".join(chunks)
        for path, size, chunks in collect_sorted_rows(run_sql(chunks_sql, medium_dir))
        if sum(map(len, chunks)) == size
    }
    expected = [
        (path, store["store_name"] or None, store["postcode"] or None)
        for path, data in files.items()
        if path.endswith(".csv")
        for store in csv.DictReader(io.StringIO(data.decode("utf-8-sig"), newline=""))
        if None not in store and None not in store.values()
    ]
    result_df = queries.ingest_large_csv(spark, medium_dir)
    expected_types = [
        "string",
        "bigint",
        *["string"] * 3,
        *["double"] * 3,
        "bigint",
        "date",
        "boolean",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_types
    assert_same_rows(result_df.select("file_path", "store_name", "postcode"), expected)


def test_sql_over_source_files_matches_sql_over_ingested_tables(spark, medium_dir, out):
    queries.ingest_sqlite_listings(spark, medium_dir).write.parquet(
        f"{out}/Listings.parquet"
    )
    queries.ingest_csv_stores(spark, medium_dir).write.parquet(f"{out}/Stores.parquet")
    assert_same_rows(
        queries.sql_over_source_files(spark, medium_dir),
        run_sql(queries.PLACES_STATEMENT, out),
    )


def test_ingestion_tolerates_randomly_corrupted_files(spark, out):
    rng = random.Random(0)
    originals = {
        ".db": build_sqlite_database(build_rooms_sql(400)),
        ".csv": b"id,title,price\n" + b'1,"a,""b""\n",2.5\r\n' * 20,
    }

    def corrupt_bytes(data: bytes) -> bytes:
        buffer = bytearray(
            data[: rng.choice([len(data), len(data), rng.randrange(1, len(data))])]
        )
        for _ in range(rng.choice([1, 4, 30])):
            # Target the SQLite header (start of the first page) and schema table (end of the first page).
            offset = rng.choice(
                [
                    rng.randrange(110),
                    rng.randrange(3990, 4110),
                    rng.randrange(len(data)),
                ]
            )
            buffer[offset % len(buffer)] = rng.choice(
                [0, 10, 13, 34, 44, 255, rng.randrange(256)]
            )
        return bytes(buffer)

    files_df = create_files_df(
        spark,
        {
            f"{n}{suffix}": corrupt_bytes(data)
            for suffix, data in originals.items()
            for n in range(1500)
        },
    )
    assert exports.list_source_tables(files_df, f"{out}/list").count() > 0
    assert (
        exports.ingest_sqlite(files_df, "rooms", ROOMS_SCHEMA, f"{out}/sqlite").count()
        > 0
    )
    assert exports.ingest_csv(files_df, ROOMS_SCHEMA, f"{out}/csv").count() > 0
    assert csv_files.infer_csv_schema(files_df).count() > 0
