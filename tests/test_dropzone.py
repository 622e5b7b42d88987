"""Test CSV ingestion from the drop zone. All records, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from stallbook.schema import RAW
from stallbook.sources import dropzone
from stallbook.sources.csv_records import read_lines
from stallbook.sources.dropzone import (
    FILE_LOG,
    DropZone,
    ingest,
    ingestion_report,
    read_with_source,
)
from stallbook.sources.files import Files
from stallbook.streaming.batches import StreamRun
from stallbook.streaming.dropzone import watch_dropzone
from tests.support import bag, collect_rows, settings

ITEMS = RAW["order_items"]
REVIEWS = RAW["order_reviews"]
SELLERS = RAW["sellers"]


@pytest.fixture
def zone(tmp_path):
    return DropZone.under(str(tmp_path / "drop zone"))


def header(table):
    return ",".join(table.columns)


def drop(zone, relative_path, *records, line_end="\n"):
    path = Path(zone.inbox, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(line_end.join(records).encode())


def load(warehouse, zone, tmp_path, as_stream):
    if as_stream:
        watch_dropzone(warehouse, zone, StreamRun(str(tmp_path / "progress")))
    else:
        ingest(warehouse, zone)


def csv_files(directory):
    return sorted(
        f"{path.parent.name}/{path.name}" for path in Path(directory).rglob("*.csv")
    )


def all_files(directory):
    return sorted(path.name for path in Path(directory).rglob("*") if path.is_file())


def test_casts_valid_values_and_rejects_invalid_records(spark, warehouse, zone):
    def make_record(item_id="1", timestamp="2025-01-31 08:15:00", price="1"):
        return f"o,{item_id},p,s,{timestamp},{price},"

    default_ts = datetime(2025, 1, 31, 8, 15)
    valid_records = {
        make_record(price="1.005"): (1, default_ts, Decimal("1.01")),
        make_record(price="-1.005"): (1, default_ts, Decimal("-1.01")),
        make_record(price='"0.00499999999999999999999999999999999999999999"'): (
            1,
            default_ts,
            Decimal(0),
        ),
        make_record(item_id='"-007"', price='""'): (-7, default_ts, None),
        make_record(item_id="2147483647", timestamp=""): (2147483647, None, Decimal(1)),
        make_record(timestamp="2017-10-15 00:30:00"): (
            1,
            datetime(2017, 10, 15, 0, 30),
            Decimal(1),
        ),
        make_record(timestamp="1500-02-28 23:59:59"): (
            1,
            datetime(1500, 2, 28, 23, 59, 59),
            Decimal(1),
        ),
    }
    invalid_ints = ["two", "3.5", "3.0", "2147483648", " 1", "1e3", "١", '"1\n"']
    invalid_prices = [
        '"12,50"',
        "$ 19.90",
        "1.2.3",
        "1e2",
        "NaN",
        ".",
        "-",
        "9999999999999999.995",
    ]
    invalid_timestamps = [
        "2025-02-30 10:00:00",
        "2025-01-12 24:00:00",
        "0000-01-01 00:00:00",
        "2025-01-31",
    ]
    invalid_timestamps += [
        "2025-01-31T08:15:00",
        "2025-1-31 08:15:00",
        "2025-01-31 08:15:60",
    ]
    invalid_records = [make_record(item_id=text) for text in invalid_ints]
    invalid_records += [make_record(price=text) for text in invalid_prices] + [
        make_record(timestamp=text) for text in invalid_timestamps
    ]
    wrong_field_count = [make_record()[:-1], make_record() + ",", make_record() + ","]
    drop(
        zone,
        "order_items/a.csv",
        "\ufeff" + header(ITEMS),
        *invalid_records,
        *valid_records,
        *wrong_field_count,
    )

    file_log = collect_rows(ingest(warehouse, zone))

    assert file_log == [
        ("order_items/a.csv", "archive", len(valid_records), len(invalid_records) + 3)
    ]
    loaded_df = warehouse.read(ITEMS).select(
        "order_item_id", "shipping_limit_date", "price"
    )
    assert bag(loaded_df) == Counter(valid_records.values())
    assert bag(zone.rejected_records(spark).drop("file_path")) == Counter(
        [(text, "bad_value") for text in invalid_records]
        + [(text, "field_count") for text in wrong_field_count]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_arbitrary_text_round_trips_across_file_splits(
    spark, warehouse, zone, line_end
):
    rng = random.Random(7)
    fragments = [*'a ",\n\\é📦\0#', '""', '\n"', ',"', "\r\n", "NULL"]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        [random_text(), f"o{i}", "", random_text(), random_text(), "", ""]
        for i in range(1500)
    ]
    rows.insert(700, ["long", "o", "", "", 'a line, ""quoted""\n' * 1500, "", ""])
    records = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    drop(zone, "order_reviews/a.csv", header(REVIEWS), *records, line_end=line_end)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            read_lines(spark.read, f"{zone.inbox}/*").select("block").distinct().count()
            > 15
        )
        ingest(warehouse, zone)

    expected = Counter(tuple(field or None for field in row) for row in rows)
    assert bag(warehouse.read(REVIEWS)) == expected


def test_malformed_quoting_does_not_affect_other_records(spark, warehouse, zone):
    drop(
        zone,
        "sellers/stray.csv",
        header(SELLERS),
        's1,1,5" nail,A',
        's2,1,"two\nlines",A',
    )
    malformed = ['s3,1,"cut off', 's5,1,"cut off too', 's7,1,"a"b,A']
    drop(
        zone,
        "sellers/cut.csv",
        header(SELLERS),
        malformed[0],
        "s4,1,x,A",
        *malformed[1:],
        "s6,1,y,A",
    )

    ingest(warehouse, zone)

    cities = dict(
        collect_rows(warehouse.read(SELLERS).select("seller_id", "seller_city"))
    )
    assert cities == {"s1": '5" nail', "s2": "two\nlines", "s4": "x", "s6": "y"}
    rejected_df = zone.rejected_records(spark).select("record_text", "reason")
    assert bag(rejected_df) == Counter((text, "bad_quoting") for text in malformed)


@pytest.mark.parametrize("block_bytes", ["100", "1000000"])
def test_loads_multiline_records_surrounded_by_malformed_records(
    spark, warehouse, zone, block_bytes
):
    cities = ["two\nlines", "plain", "\nfenced\n", "long\n" * 50 + "end", "plain"] * 6
    records = [f's{i},1,"{city}",A' for i, city in enumerate(cities)]
    malformed = {25: 'x,1,stray",A', 15: 'x,1,"cut off again', 5: 'x,1,"cut off'}
    for position, record in malformed.items():
        records.insert(position, record)
    drop(zone, "sellers/a.csv", header(SELLERS), *records, 'x,1,"the upload ended he')

    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        ingest(warehouse, zone)

    loaded_df = (
        warehouse.read(SELLERS)
        .filter("seller_id <> 'x'")
        .select("seller_id", "seller_city")
    )
    assert bag(loaded_df) == Counter((f"s{i}", city) for i, city in enumerate(cities))
    assert bag(zone.rejected_records(spark).select("reason")) == {("bad_quoting",): 3}


def test_unterminated_quote_is_not_closed_by_later_record(warehouse, zone):
    drop(
        zone,
        "sellers/a.csv",
        header(SELLERS),
        's1,1,"cut off',
        "s2,1,x,A",
        's3,1,"\nx",A',
    )
    ingest(warehouse, zone)
    assert ("s2", "1", "x", "A") in collect_rows(warehouse.read(SELLERS))


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
def test_skips_only_headers_when_one_task_reads_many_files(
    spark, warehouse, zone, tmp_path, as_stream
):
    for i in range(12):
        drop(zone, f"sellers/{i}.csv", header(SELLERS), *[f"s{i},1,x,A"] * i)
        drop(zone, f"order_items/{i}.CSV", header(ITEMS), f'"o\n",{i},p,s,,,')
    compressed = gzip.compress(f'{header(SELLERS)}\npacked,1,"x\ny",A\n'.encode())
    Path(zone.inbox, "sellers/packed.csv.gz").write_bytes(compressed)

    single_task_conf = {
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings(spark, single_task_conf):
        load(warehouse, zone, tmp_path, as_stream)

    expected_sellers = {(f"s{i}",): i for i in range(1, 12)} | {("packed",): 1}
    assert bag(warehouse.read(SELLERS).select("seller_id")) == expected_sellers
    items_df = warehouse.read(ITEMS).select("order_id", "order_item_id")
    assert sorted(collect_rows(items_df)) == [("o\n", i) for i in range(12)]
    assert zone.rejected_records(spark).isEmpty()
    assert not list(tmp_path.rglob("temporary-*"))


def test_no_records_are_lost_when_executors_scale_down_between_passes(
    spark, warehouse, zone, monkeypatch
):
    parallelism_key = "spark.sql.leafNodeDefaultParallelism"
    original_parse_table = dropzone.parse_table

    def parse_with_lower_parallelism(*args):
        spark.conf.set(parallelism_key, "3")
        return original_parse_table(*args)

    monkeypatch.setattr(dropzone, "parse_table", parse_with_lower_parallelism)
    drop(zone, "sellers/a.csv", header(SELLERS), *(f"s{i},1,x,A" for i in range(900)))
    with settings(
        spark, {parallelism_key: "7", "spark.sql.files.openCostInBytes": "1"}
    ):
        assert collect_rows(ingest(warehouse, zone)) == [
            ("sellers/a.csv", "archive", 900, 0)
        ]


def test_file_modified_during_ingestion_is_reloaded_on_retry(
    warehouse, zone, monkeypatch
):
    original_parse_table = dropzone.parse_table

    def modify_file_then_parse(*args):
        (claimed_path,) = Path(zone.claimed).rglob("*.csv")
        claimed_path.write_text(f"{header(SELLERS)}\ns3,1,x,A")
        return original_parse_table(*args)

    drop(zone, "sellers/a.csv", header(SELLERS), "s1,1,x,A", "s2,1,x,A")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="different lines"
    ):
        patch.setattr(dropzone, "parse_table", modify_file_then_parse)
        ingest(warehouse, zone)

    assert warehouse.read(SELLERS).isEmpty()
    assert collect_rows(ingest(warehouse, zone)) == [("sellers/a.csv", "archive", 1, 0)]


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
def test_every_incoming_file_is_logged_and_moved_out_of_inbox(
    warehouse, zone, tmp_path, as_stream
):
    valid_files = ["sellers/daily.csv", "sellers/_b.csv", "sellers/.c", "sellers/d.Csv"]
    valid_files += ["sellers/2025-01-05T10:30.csv"]
    misplaced_files = ["_old/c.csv", "loose.csv", "sellers/deeper/e.csv"]
    for name in [*valid_files, *misplaced_files]:
        drop(zone, name, header(SELLERS), "s1,1,x,A")
    compressed = gzip.compress(f"{header(SELLERS)}\n{'s9,1,x,A\n' * 50_000}".encode())
    unreadable_files = {
        "empty.csv": b"",
        "damaged.csv.gz": b"not gzip",
        "cut.csv.GZ": compressed[:-99],
    }
    for name, content in unreadable_files.items():
        Path(zone.inbox, "sellers", name).write_bytes(content)
    load(warehouse, zone, tmp_path, as_stream)
    drop(zone, "sellers/daily.csv", header(SELLERS), "s2,1,x,A")
    load(warehouse, zone, tmp_path, as_stream)

    assert bag(warehouse.read(FILE_LOG)) == Counter(
        [(name, "archive", 1, 0) for name in [*valid_files, "sellers/daily.csv"]]
        + [(name, "error", 0, 1) for name in misplaced_files]
        + [(f"sellers/{name}", "error", 0, 0) for name in unreadable_files]
    )
    assert bag(warehouse.read(SELLERS).select("seller_id")) == {("s1",): 5, ("s2",): 1}
    assert all_files(zone.inbox) == all_files(zone.claimed) == []
    assert len(all_files(zone.archive)) == 6 and set(unreadable_files) < set(
        all_files(zone.error)
    )


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
def test_rejects_empty_file_when_it_is_the_only_input(
    warehouse, zone, tmp_path, as_stream
):
    drop(zone, "sellers/nothing.csv")
    load(warehouse, zone, tmp_path, as_stream)
    assert collect_rows(warehouse.read(FILE_LOG)) == [
        ("sellers/nothing.csv", "error", 0, 0)
    ]


def test_watcher_sleeps_for_configured_interval_between_polls(
    warehouse, zone, tmp_path, monkeypatch
):
    mock_sleep = Mock(side_effect=[None, KeyboardInterrupt])
    monkeypatch.setattr("stallbook.streaming.dropzone.sleep", mock_sleep)
    with pytest.raises(KeyboardInterrupt):
        watch_dropzone(
            warehouse, zone, StreamRun(str(tmp_path / "progress"), "2 minutes")
        )
    assert [call.args for call in mock_sleep.call_args_list] == [(120,), (120,)]


def test_completed_uploads_are_moved_to_archive_or_error_directory(
    spark, warehouse, zone
):
    special_char_path = "sellers/50% [of] a+b é{1}.csv"
    quoted_header = ",".join(f'"{name}"' for name in SELLERS.columns)
    drop(zone, special_char_path, quoted_header, "s1,01234,x,A", header(SELLERS), "")
    drop(zone, "sellers/header only.csv", header(SELLERS))
    drop(zone, "sellers/nothing.csv")
    drop(zone, "sellers/reordered.csv", ",".join(reversed(SELLERS.columns)), "A,x,1,s2")
    drop(zone, "returns/a.csv", "order_id", "o1", "o1")
    drop(zone, "sellers/uploading.csv.part", header(SELLERS), "s3,1,x,A")

    assert sorted(collect_rows(ingest(warehouse, zone, files_per_load=3))) == [
        ("returns/a.csv", "error", 0, 2),
        (special_char_path, "archive", 2, 0),
        ("sellers/header only.csv", "archive", 0, 0),
        ("sellers/nothing.csv", "error", 0, 0),
        ("sellers/reordered.csv", "error", 0, 1),
    ]
    assert all_files(zone.inbox) == ["uploading.csv.part"]
    assert csv_files(zone.archive) == [special_char_path, "sellers/header only.csv"]
    rejected_files = ["returns/a.csv", "sellers/nothing.csv", "sellers/reordered.csv"]
    assert csv_files(zone.error) == rejected_files
    assert (special_char_path, "s1", "01234", "x", "A") in collect_rows(
        read_with_source(warehouse, SELLERS)
    )
    reasons = bag(zone.rejected_records(spark).select("reason"))
    assert reasons == {("unknown_folder",): 2, ("bad_header",): 1}

    assert ingest(warehouse, zone).isEmpty()
    drop(zone, special_char_path, header(SELLERS), "s1,01234,x,A")
    assert collect_rows(ingest(warehouse, zone)) == [
        (special_char_path, "archive", 1, 0)
    ]
    assert warehouse.read(SELLERS).count() == 3


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
@pytest.mark.parametrize(
    "fails_at", ["/claimed/sellers/", "/order_items/appended/", "/b.csv"]
)
def test_interrupted_load_recovers_with_exactly_once_semantics(
    warehouse, zone, tmp_path, monkeypatch, as_stream, fails_at
):
    original_move = Files.move

    def failing_move(files, source, target):
        if fails_at in target:
            raise OSError("made-up outage")
        original_move(files, source, target)

    drop(zone, "order_items/a.csv", header(ITEMS), "o1,1,p,s,,,", "o1,one,p,s,,,")
    drop(zone, "sellers/a.csv", header(SELLERS), 's1,1,"x\ny",A')
    drop(zone, "sellers/b.csv", header(SELLERS), 's1,1,"x\ny",A')
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Files, "move", failing_move)
        load(warehouse, zone, tmp_path, as_stream)
    drop(zone, "sellers/c.csv", header(SELLERS), "s2,1,x,A")
    load(warehouse, zone, tmp_path, as_stream)

    report = {
        name: counts
        for name, *counts in collect_rows(ingestion_report(warehouse, zone))
    }
    expected_counts = {"order_items": [1, 1, 1], "sellers": [3, 2, 0]}
    assert report == dict.fromkeys(RAW, [0, 0, 0]) | expected_counts
    assert (csv_files(zone.inbox), len(csv_files(zone.archive))) == ([], 4)
    assert warehouse.read(FILE_LOG).count() == 4
