import base64
import gzip
import hashlib
import random
from io import BytesIO
from urllib.parse import unquote, urlsplit

from joinlens.llm import warc
from joinlens.llm.warc import capture_history, merge_runs, read_record, write_archives


def test_pages_come_back(spark, tmp_path):
    html = {1: "<p>ü</p>\r\n\r\nWARC/1.1\r\n", 2: None, 3: "", 4: "<p>same</p>", 5: "<p>same</p>", 6: "x" * 300_000, 7: "<p>same</p>"}
    rows = [(k, None if k == 4 else f"http://www.b{k % 3}.example.com/a b\n{k}", v) for k, v in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS digest")
    write_archives(pages, f"{tmp_path}/w")
    got = capture_history(spark, f"{tmp_path}/w").collect()
    assert [(r.url_key, r.captured, r.page_id) for r in got] == sorted((r.url_key, r.captured, r.page_id) for r in got)
    by_id = {r.page_id: r for r in got}
    assert set(by_id) == set(html)
    for k, text in html.items():
        payload = (text or "").encode()
        assert by_id[k].payload_bytes == len(payload)
        assert by_id[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert by_id[k].refers_to == {2: 3, 4: 7, 5: 7}.get(k)
        assert by_id[k].record_type == ("revisit" if k in (2, 4, 5) else "response")


def test_small_payloads_are_responses(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/w", min_revisit_bytes=3)
    assert {r.page_id: r.refers_to for r in capture_history(spark, f"{tmp_path}/w").collect()} == {1: None, 2: None, 3: 4, 4: None}
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert capture_history(spark, f"{tmp_path}/none").count() == 0


def test_offsets_lead_to_records_and_captures_are_in_time_order(spark, tmp_path):
    times = [f"2024-0{1 + (5 * k) % 9}-01T00:00:00Z" for k in range(9)]
    rows = [(k, "http://a.example/x" if k % 2 else "http://b.example/", f"<p>{k}</p>" * k * 50, t) for k, t in enumerate(times)]
    pages = spark.createDataFrame([*rows, (9, "http://a.example/x", "late", None)], "page_id long, url string, html string, at string")
    write_archives(pages, f"{tmp_path}/w", captured=pages["at"])
    got = capture_history(spark, f"{tmp_path}/w").collect()
    assert [r.captured for r in got if "a.example" in r.url] == ["1970-01-01T00:00:00Z", *sorted(times[1::2])]
    assert [r.captured for r in got if "b.example" in r.url] == sorted(times[::2])
    for r in got:
        with open(unquote(urlsplit(r.run).path), "rb") as archive:
            _, headers, block = read_record(archive, r.offset)
            assert headers["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
            assert len(block.partition(b"\r\n\r\n")[2]) == r.payload_bytes
            archive.seek(0)
            assert gzip.decompress(archive.read()).count(b"WARC/1.1\r\n") >= 1


def test_records_longer_than_a_gzip_member(monkeypatch):
    monkeypatch.setattr(warc, "MEMBER_BYTES", 100)
    made = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (n, b"x" * n) for n in (0, 30, 5000, 57)]
    archive = BytesIO(b"".join(warc.compressed(m) + b"\0" for m in made))
    assert [len(block) for _, _, block in warc.records(archive)] == [0, 30, 5000, 57]


def test_slices_of_runs_in_any_order():
    rng = random.Random(3)
    row = lambda: ("f", rng.choice("abc"), str(rng.randrange(3)), rng.randrange(99), None, 0, "response", 1, "d", None)
    key = lambda r: r[1:4]
    slices = [sorted((row() for _ in range(n)), key=key) for n in (5, 0, 1200, 1, 30, 700)]
    got = [r for b in warc._merged([warc._batch(s) for s in slices]) for r in zip(*(c.to_pylist() for c in b.columns), strict=True)]
    assert [key(r) for r in got] == sorted(key(r) for s in slices for r in s)
    assert sum(b.num_rows for b in warc._merged([])) == 0


def test_merge_runs_in_order():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(n)]
        assert list(merge_runs(runs, lambda x: x)) == sorted(x for r in runs for x in r)
