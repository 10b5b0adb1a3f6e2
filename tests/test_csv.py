"""Test CSV record parsing and file reading. The edge-case and malformed strings are synthetic test data."""

import csv
import io
import random

import pytest

from reelcast import schemas
from reelcast.collection.csv_records import parse_records
from reelcast.features.tables import get_feature_columns
from reelcast.plans import collect
from reelcast.sources.outputs import read_output
from reelcast.sources.tables import read_table
from tests.builders import make_dataframe
from tests.comparing import index_by_key

HEADER = ",".join(schemas.FILM.names)

_rng = random.Random(11)
_PIECES = [*'",\\\n\r\t a# 🎬', '""', "\r\n", '\\"', '","']
EDGE_CASE_TEXTS = [
    "NA",
    "Null",
    *("".join(_rng.choices(_PIECES, k=_rng.randint(1, 6))) for _ in range(600)),
]


def make_csv_record(**fields: str) -> str:
    """Build a CSV record from the given fields without quoting or escaping them."""
    fields = {"id": "1", "budget": "2", "revenue": "3"} | fields
    return ",".join(fields.get(name, "") for name in schemas.FILM.names)


def quoted(text: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow([text])
    return buffer.getvalue().removesuffix("\r\n")


def typed(spark, texts):
    rows = [
        {"record_id": record_id, "file_name": "a.csv", "csv_text": text}
        for record_id, text in enumerate(texts)
    ]
    return index_by_key(
        parse_records(make_dataframe(spark, rows, schemas.CSV_RECORD)), "record_id"
    )


def test_parsing_assigns_validation_status(spark):
    expected_statuses = {
        "": "bad_shape",
        make_csv_record() + ",": "bad_shape",
        make_csv_record()[:-1]: "bad_shape",
        make_csv_record(title='"open'): "bad_shape",
        make_csv_record(overview_length='"7'): "bad_shape",
        make_csv_record(id=""): "bad_value",
        make_csv_record(budget='""'): "bad_value",
        make_csv_record(budget='"1,000"'): "bad_value",
        make_csv_record(budget="1e3"): "bad_value",
        make_csv_record(budget="9223372036854775808"): "bad_value",
        make_csv_record(runtime="97.5"): "bad_value",
        make_csv_record(runtime=" 97"): "bad_value",
        make_csv_record(runtime='"97\n"'): "bad_value",
        make_csv_record(runtime="2147483648"): "bad_value",
        make_csv_record(popularity="NaN"): "bad_value",
        make_csv_record(popularity="1d"): "bad_value",
        make_csv_record(popularity="1e999"): "bad_value",
        make_csv_record(
            runtime="-97.00",
            budget="9223372036854775807.0",
            popularity="1.5E2",
            title='5" tall',
        ): "ok",
    }
    rows = typed(spark, [*expected_statuses, HEADER])
    assert {
        text: rows[record_id].status for record_id, text in enumerate(expected_statuses)
    } == expected_statuses
    assert len(rows) == len(expected_statuses)
    *rejected, accepted = (
        rows[record_id] for record_id in range(len(expected_statuses))
    )
    assert all(row[name] is None for row in rejected for name in schemas.FILM.names)
    assert (accepted.runtime, accepted.budget, accepted.popularity, accepted.title) == (
        -97,
        2**63 - 1,
        150,
        '5" tall',
    )


def test_parsing_preserves_arbitrary_text(spark):
    texts = [*EDGE_CASE_TEXTS, 'long "text", ' * 20_000]
    rows = typed(
        spark, [make_csv_record(title=quoted(text), genres='""') for text in texts]
    )
    assert [(rows[i].title, rows[i].genres) for i in range(len(texts))] == [
        (text, None) for text in texts
    ]


def test_reads_model_table_from_plain_csv(spark, tmp_path):
    (tmp_path / "table.csv").write_text("id,budget,log_revenue\n1,5,2.5\n")
    for path in (tmp_path, tmp_path / "table.csv"):
        df = read_output(spark, str(path))
        assert get_feature_columns(df) == ("budget",) and df.collect() == [(1, 5, 2.5)]
