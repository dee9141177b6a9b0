"""Landed CSV files with their own headers read back to the landing lines."""

import csv
import os

from marquee.operators import clean as C
from marquee.schema import MOVIE_COLUMN_NAMES
from marquee.sources.landing_csv import read_landed_csv
from tests.builders import feed_files, feed_rows, movie, ts

FULL = list(MOVIE_COLUMN_NAMES)


def _write(root, name, header, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    canon = [C.normalized_name_py(h) for h in header]
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(header)
        for values in lines:
            w.writerow(["" if values.get(c) is None else values[c] for c in canon])


def test_each_file_is_read_with_its_own_header(spark, tmp_path):
    # Titles and names are made up for the test.
    root = str(tmp_path / "landing-root")
    shuffled = list(reversed(FULL))
    titled = [h.replace("_", " ").title() if h != "color" else " color " for h in FULL]
    no_genres = [h for h in FULL if h != "genres"]
    files_spec = [
        ("landing/a.csv", ts(1), FULL, [movie("Plain", "2001", "D1"), movie('Quote "x", y', "2002", "D2", plot_keywords="two\nlines")]),
        ("landing/b.csv", ts(2), shuffled, [movie("Shuffled", "2003.0", "D3", genres="Drama|Crime")]),
        ("landing/c.csv", ts(3), titled, [movie("Café ", "2004", "Д4", language="None")]),
        ("landing/d.csv", ts(4), no_genres, [movie("No genres", "2005", "D5", genres="Lost")]),
    ]
    for name, _, header, lines in files_spec:
        _write(root, name, header, lines)
    manifest = feed_files(spark, [(n, t, h) for n, t, h, _ in files_spec])
    got = C.extract_movies(C.parse_lines(read_landed_csv(spark, root, manifest), manifest))

    expected_rows = feed_rows(spark, [
        (n, i + 1, {c: v for c, v in vals.items() if c in [C.normalized_name_py(x) for x in h]})
        for n, _, h, lines in files_spec for i, vals in enumerate(lines)
    ])
    expected = C.extract_movies(C.parse_lines(expected_rows, manifest))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    titles = {r.movie_title: r for r in got.collect()}
    assert titles["No genres"].genres is None and titles["Shuffled"].title_year == 2003
    assert titles['Quote "x", y'].plot_keywords == "two\nlines"


def test_single_header_csv_is_normalized_and_typed(spark, tmp_path):
    # Made-up rows for the test.
    from marquee.sources.csv_files import read_csv_with_header

    header = [" Movie Title ", "Title Year", "DIRECTOR_NAME", "budget", "Unknown Extra"]
    path = tmp_path / "one.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerow(["Movie1", "2009.0", "Director1", "NA", "x"])
    row = read_csv_with_header(spark, str(path)).first()
    assert (row.movie_title, row.title_year, row.director_name, row.budget, row.gross) == (
        "Movie1", 2009, "Director1", None, None
    )


def test_csv_stream_with_restart_equals_batch_run(spark, tmp_path):
    # Movies and files are made up for the test.
    from marquee.plans import etl
    from marquee.sources import movie_table
    from marquee.sources.storage import new_workspace
    from marquee.streaming.ingest import ingest_landed_csv_stream
    from tests.builders import catalog

    root = str(tmp_path / "landing")
    shuffled = list(reversed(FULL))
    phase1 = [
        ("landing/2026/01/01/a.csv", ts(1), FULL, [movie("A", "2001", "D"), movie("B", "2002", "D")]),
        ("landing/2026/01/02/b.csv", ts(2), shuffled, [movie("A", "2001", "D", num_voted_users="9"), movie("C", "2003", "D")]),
    ]
    phase2 = [
        ("landing/2026/01/03/c.csv", ts(3), [h.upper() for h in FULL], [movie("D", "2004", "D"), movie("B", "2002", "D")]),
        ("landing/2026/01/04/d.csv", ts(4), [h for h in FULL if h != "budget"], [movie("E", "2005", "D")]),
    ]
    stored = catalog(spark, [{"id": 4, "unique_key": "C_2003.0_D"}])
    manifest_path = str(tmp_path / "manifest")

    def land(spec, mode):
        for name, _, header, lines in spec:
            _write(root, name, header, lines)
        feed_files(spark, [(n, t, h) for n, t, h, _ in spec]).write.mode(mode).parquet(manifest_path)

    table = new_workspace(spark, "csv-stream-table")
    movie_table.create_table(spark, table, stored)
    work = new_workspace(spark, "csv-stream")
    land(phase1, "overwrite")
    ingest_landed_csv_stream(spark, root, manifest_path, table, f"{work}/log", f"{work}/ckpt")
    land(phase2, "append")
    ingest_landed_csv_stream(spark, root, manifest_path, table, f"{work}/log", f"{work}/ckpt")
    streamed = sorted((r.id, r.unique_key, r.num_voted_users) for r in movie_table.read_table(spark, table).collect())

    everything = phase1 + phase2
    rows = feed_rows(spark, [
        (n, i + 1, {c: v for c, v in vals.items() if c in [C.normalized_name_py(x) for x in h]})
        for n, _, h, lines in everything for i, vals in enumerate(lines)
    ])
    batch_table = new_workspace(spark, "csv-batch-table")
    movie_table.create_table(spark, batch_table, stored)
    etl.run_etl(spark, rows, feed_files(spark, [(n, t, h) for n, t, h, _ in everything]), batch_table, None)
    batch = sorted((r.id, r.unique_key, r.num_voted_users) for r in movie_table.read_table(spark, batch_table).collect())
    assert streamed == batch
    assert [k for _, k, _ in streamed] == ["C_2003.0_D", "A_2001.0_D", "B_2002.0_D", "D_2004.0_D"]
