import datetime as dt
import json

import pytest

from urbanlake import schemas
from urbanlake.plans.page_ingest import PageIngest
from urbanlake.sources.pages import follow_pages
from urbanlake.sources.tables import Tables

JUNE, JULY = dt.date(2026, 6, 1), dt.date(2026, 7, 1)


def page(url, following=None, records=(), window=None, body=None):
    """A made-up API response; ``window`` is the channel of a first page."""
    answer = {"value": list(records)} | ({"@iot.nextLink": following} if following else {})
    return (url, *(("bike-share", window, JUNE, JULY) if window else (None,) * 4), json.dumps(answer) if body is None else body)


def record(i, result=1):
    return {"@iot.id": i, "result": result, "phenomenonTime": f"2026-06-0{i % 9 + 1}T00:00:00Z"}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        page("a1", "a2", [record(1), record(2, "closed")], window=1), page("a2", "a3", [record(2, "closed"), record(3, None)]), page("a3"),
        page("b1", "b2", [record(4)], window=2), page("b2", "b3", [record(5)]), page("b3", "b2", [record(6)]),
        page("c1", "c2", [record(7)], window=3),
        page("d1", "d2", [record(8)], window=4), page("d2", body='{"value":[{"@iot.id":9,'),
        page("e1", window=5),
        page("lost", "a2", [record(10)]),
    ]
    return spark.createDataFrame(rows, schemas.RECORDED_PAGES).repartition(3)


def test_pages_get_their_window_and_place(pages):
    got = sorted((r.datastream_id, r.place, r.page_url, r.row_count, r.stopped_by) for r in follow_pages(pages).collect())
    assert got == [
        (1, 1, "a1", 2, None), (1, 2, "a2", 2, None), (1, 3, "a3", 0, None),
        (2, 1, "b1", 1, "loop"), (2, 2, "b2", 1, "loop"), (2, 3, "b3", 1, "loop"),
        (3, 1, "c1", 1, "missing page"), (3, 2, "c2", 0, "missing page"),
        (4, 1, "d1", 1, "cut body"), (4, 2, "d2", 0, "cut body"),
        (5, 1, "e1", 0, None),
    ]
    capped = {(r.datastream_id, r.place): r.stopped_by for r in follow_pages(pages, max_pages=2).collect()}
    assert capped[1, 2] == "page cap" and (1, 3) not in capped and capped[5, 1] is None
    assert follow_pages(pages.limit(0)).isEmpty()


def test_long_chains_take_few_rounds(spark, monkeypatch):
    from urbanlake.sources import pages as P

    tables = []
    monkeypatch.setattr(P, "_written", lambda df, name, write=P._written: tables.append(name) or write(df, name))
    chain = spark.createDataFrame([page(f"p{i}", f"p{i + 1}" if i < 999 else None, window=int(i == 0)) for i in range(1000)], schemas.RECORDED_PAGES)
    read = follow_pages(chain)
    assert read.where("place = cast(substring(page_url, 2) as int) + 1 and not truncated").count() == 1000
    assert tables.count("pages_reached") <= 12


def test_only_whole_windows_land_and_only_once(spark, pages, scratch):
    job = PageIngest(spark, scratch)
    job.load(pages, "first", "2026-08-01T02:15:00Z")
    rows = sorted(tuple(r) for r in job.bronze().select("observation_id", "datastream_id", "result", "window_month").collect())
    assert rows == [(1, 1, "1", 6), (2, 1, '"closed"', 6), (2, 1, '"closed"', 6), (3, 1, None, 6)]
    assert sorted((r.datastream_id, r.row_count) for r in job.finished().collect()) == [(1, 4), (5, 0)]
    assert {r.datastream_id: r.stopped_by for r in job.truncated().collect()} == {2: "loop", 3: "missing page", 4: "cut body"}

    # The missing page arrives: only its window is new.
    more = pages.union(spark.createDataFrame([page("c2", None, [record(11)])], schemas.RECORDED_PAGES))
    job.load(more, "second", "2026-08-02T02:15:00Z")
    assert job.bronze().count() == 6 and {r.datastream_id for r in job.truncated().collect()} == {2, 4}
    job.load(more, "third", "2026-08-03T02:15:00Z", overwrite=True)
    assert job.bronze().count() == 12


def test_a_run_that_stops_before_its_log_shows_nothing(spark, pages, scratch, monkeypatch):
    job = PageIngest(spark, scratch)
    from urbanlake.plans import page_ingest as PI

    def stop(*args, **options):
        write(*args, **options)
        raise KeyboardInterrupt

    write = PI.bronze_write
    monkeypatch.setattr(PI, "bronze_write", stop)
    with pytest.raises(KeyboardInterrupt):
        job.load(pages, "first", "2026-08-01T02:15:00Z")
    assert job.bronze().isEmpty() and job.finished().isEmpty()
    monkeypatch.undo()
    job.load(pages, "first", "2026-08-01T02:15:00Z")
    assert job.bronze().count() == 4


def test_recorded_pages_equal_a_walk_from_page_to_page(spark, data_dir):
    table = Tables(spark, f"{data_dir}/odd").recorded_pages
    rows = {r.page_url: r for r in table.collect()}
    expected = {}
    for r in rows.values():
        if r.source:
            url, seen, ok = r.page_url, [], True
            while ok and url:
                ok = url in rows and url not in seen
                try:
                    answer = json.loads(rows[url].body) if ok else {}
                except (TypeError, ValueError):
                    ok = False
                seen.append(url)
                url = answer.get("@iot.nextLink") if ok else None
            expected[r.page_url] = (len(set(seen)), not ok)
    got = {}
    for r in follow_pages(table).collect():
        n, start, cut = got.get((r.datastream_id, r.window_start), (0, None, None))
        got[r.datastream_id, r.window_start] = (n + 1, r.page_url if r.place == 1 else start, r.truncated)
    assert {start: (n, cut) for n, start, cut in got.values()} == expected and len(expected) > 10
