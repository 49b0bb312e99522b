"""Gzip files of a landing folder: small ones are read whole, and give the same lines as Spark's text source."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from starmart.sources import landing

# Made-up files: every kind of line end, a byte order mark, bytes that are no UTF-8, two gzip members, and no lines.
FILES = {
    "ends": gzip.compress(b"a\nb\r\nc\rd\n\n\ne"),
    "mark": gzip.compress(b"\xef\xbb\xbf{}\n\xef\xbb\xbf{}\n"),
    "bytes": gzip.compress("é\x0b\x0c\x1c\x85  x\n".encode() + b"\xff\xfe\n"),
    "members": gzip.compress(b"one\ntw") + gzip.compress(b"o\nthree"),
    "none": gzip.compress(b""),
    "large": gzip.compress(random.Random(3).randbytes(40_000).hex(" ", 20).replace(" ", "\n").encode()),
}


def _written(folder):
    for name, content in FILES.items():
        (folder / f"review-{name}.json.gz").write_bytes(content)
    return str(folder)


def test_lines_are_those_of_the_text_source(spark, tmp_path):
    folder = _written(tmp_path)
    assert len(FILES["ends"]) < landing.SMALL_FILE < len(FILES["large"])
    got = landing.read_landed_lines(spark, folder).select("path", F.hex("line"), "line_no").collect()
    texts = spark.read.text(folder).select(F.col("_metadata.file_path"), F.hex("value"), F.monotonically_increasing_id()).orderBy(F.monotonically_increasing_id()).collect()
    want, at = [], {}
    for uri, line, _ in texts:
        at[uri] = at.get(uri, 0) + 1
        want.append((uri.removeprefix("file:"), line, at[uri]))
    assert sorted(map(tuple, got)) == sorted(want)


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"review-{i}.json.gz").write_bytes(gzip.compress(b"{}\n"))
    with landing.many_small_files(spark):
        rows = landing.landed_rows(spark, str(tmp_path))
        assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
        assert rows.count() == 400


def test_a_damaged_small_file_fails_the_reading(spark, tmp_path):
    # A made-up file that was cut off.
    (tmp_path / "review-cut.json.gz").write_bytes(gzip.compress(b"{}\n" * 50)[:-9])
    with pytest.raises(Exception, match="EOF|end"):
        landing.landed_rows(spark, str(tmp_path)).collect()
