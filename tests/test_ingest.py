"""Tests for archive and text file ingestion. All test data, valid or corrupt, is synthetic."""

import io
import re
import zipfile
from pathlib import Path

import pytest

from halfstar.functions.scale import RATING_SCALE
from halfstar.operators.splits import holdout_split
from halfstar.session import settings
from halfstar.sources.delimited import read_movie_text
from halfstar.sources.tables import read_table
from tests.support import assert_same_rows

parametrize_datasets = pytest.mark.parametrize(
    "data", ["medium_dir", "awkward_dir", "empty_dir"]
)
parametrize_readers = pytest.mark.parametrize(
    "through_spark", [False, True], ids=["streamed", "loaded"]
)


def reference_lines(spark, data_dir):
    lines = []
    for archive_id, _, content in sorted(
        read_table(spark, data_dir, "rating_archives").collect()
    ):
        if content is not None and zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for name in archive.namelist():
                if Path(name).name in ("ratings.dat", "movies.dat"):
                    for line_number, line in enumerate(
                        archive.read(name).splitlines(), start=1
                    ):
                        lines.append(
                            (
                                archive_id,
                                Path(name).name,
                                line_number,
                                line.decode(errors="replace"),
                            )
                        )
    return lines


def reference_ratings(lines):
    def parse_int(text):
        return int(text) if re.fullmatch(r" *[0-9]{1,18} *", text) else None

    movies, ratings = {}, []
    for _, member, _, line in lines:
        if member == "movies.dat":
            item, title, genres = [*line.split("::", 2), "", ""][:3]
            movies[parse_int(item)] = title, genres
        elif len(fields := line.split("::")) == 4 and re.fullmatch(
            r" *[0-9]+(\.[0-9]+)? *", fields[2]
        ):
            ratings.append(
                (
                    parse_int(fields[0]),
                    parse_int(fields[1]),
                    float(fields[2]),
                    parse_int(fields[3]),
                )
            )
    return [
        row + movies.get(row[1], (None, None))
        for row in ratings
        if None not in row[:2] and row[2] in RATING_SCALE
    ]


def make_two_member_archive(codec):
    """Build a ZIP archive large enough that chunks are emitted before any corruption is detected."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", codec) as archive:
        archive.writestr(
            "ratings.dat", "".join(f"{i}::{i**2}::4::9\n" for i in range(5_000))
        )
        archive.writestr("notes.txt", "not for us")
    return bytearray(buffer.getvalue())


def test_read_movie_text_preserves_special_characters(spark, tmp_path):
    (tmp_path / "m.dat").write_text(
        '1:: "Caf\u00e9": \\N ::A|B::C\n\nx::Only Title\n', encoding="utf-8"
    )
    expected = [
        (1, ' "Caf\u00e9": \\N ', "A|B::C"),
        (None, "", ""),
        (None, "Only Title", ""),
    ]
    assert_same_rows(read_movie_text(spark, str(tmp_path)), expected)
