from pathlib import Path

import numpy as np
from pyarrow import fs

from cardloom.cards import downloads
from cardloom.plans import images
from cardloom.sources import file_store
from cardloom.sources.tables import read_table
from tests import png
from tests.odd_tables import START, write_rows
from tests.support import collect_by_key, collect_sorted_rows
from tests.test_pictures import convert_to_jpeg


def test_restarted_download_skips_fetched_files(spark, odd_dir, out_dir):
    first_run = images.image_download_run(spark, odd_dir, out_dir).first()
    log = read_table(spark, out_dir, "download_log").collect()
    fetched = {row.path for row in log if row.outcome == "fetched"}
    expected = (
        fetched | collect_by_key(read_table(spark, odd_dir, "image_files")).keys()
    )
    assert fetched and len(log) == first_run.n_succeeded + first_run.n_failed
    assert (
        collect_by_key(read_table(spark, out_dir, "updated_image_files")).keys()
        == expected
    )

    second_run = images.image_download_run(spark, odd_dir, out_dir).first()
    assert second_run.n_skipped == second_run.n_succeeded >= first_run.n_succeeded
    assert (
        collect_by_key(read_table(spark, out_dir, "updated_image_files")).keys()
        == expected
    )


def test_live_download_stores_resizes_and_retries(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(downloads, "TASKS_PER_CORE", 1)
    png_bytes = png.encode(np.full((40, 30, 3), 90, np.uint8))
    # Fake server; no network requests are made.
    server = {
        "h/small.jpg": (200, b"as it is"),
        "h/large.png": (200, png_bytes),
        "h/broken.png": (200, png_bytes[:50]),
        "h/gone.jpg": (404, None),
        "h/slow.jpg": (None, None),
    }
    sizes = ["small", "large", "normal", "small", "small"]
    card = {"name": "Ox", "lang": "en", "set_code": "s"}
    records = [
        card | {"card_id": i, "collector_number": str(i), "image_uris": [image_uri]}
        for i, image_uri in enumerate(zip(sizes, server))
    ]
    records += [records[0] | {"card_id": 8}, card | {"card_id": 9}]
    write_rows(tmp_path / "card_records.parquet", "card_records", records, like=odd_dir)

    def download():
        images.image_download_live(
            spark, str(tmp_path), out_dir, online=True, get=server.get
        )
        return read_table(spark, out_dir, "download_report").first()

    assert download() == (7, 3, 0, 4, 2, 0, 1)
    folder = Path(out_dir, "images/cards/Ox")
    assert (folder / "s_0.jpg").read_bytes() == b"as it is"
    assert png.decode((folder / "s_1.png").read_bytes()).shape == (204, 146, 3)

    server["h/slow.jpg"] = (200, b"at last")
    assert download() == (7, 4, 3, 3, 3, 0, 1)
    statuses = {
        row.url: row.http_status
        for row in read_table(spark, out_dir, "fetch_log").collect()
    }
    assert statuses == {"h/broken.png": 200, "h/gone.jpg": 404, "h/slow.jpg": 200}

    recorded = collect_by_key(
        read_table(spark, out_dir, "image_files").select("path", "size_bytes")
    )
    assert (
        collect_by_key(images.image_store_listing(spark, out_dir).drop("folder"))
        == recorded
    )


def test_download_replays_recorded_responses(spark, odd_dir, tmp_path, out_dir):
    png_bytes = png.encode(np.full((40, 30, 3), 90, np.uint8))
    # Synthetic responses, some deliberately invalid: size, URL, status, body, expected results.
    cases = [
        ("small", "h/0.jpg", 200, b"", "copied", "other", None),
        ("small", "h/1.jpg", 200, png_bytes, "copied", "png", None),
        ("large", "h/2.JPEG?v=1", 200, png_bytes, "resized", "jpeg", None),
        (
            "normal",
            "h/3.png",
            200,
            convert_to_jpeg(spark, png_bytes),
            "resized",
            "png",
            None,
        ),
        ("normal", "h/4.gif", 200, png_bytes, "failed", None, "unknown_ending"),
        ("normal", "h/5.png", 200, png_bytes[:-1], "failed", None, "broken_picture"),
        ("small", "h/6.jpg", 404, png_bytes, "failed", None, "http_error"),
        ("small", "h/7.jpg", 200, None, "failed", None, "no_content"),
        ("small", "h/8.jpg", None, None, "failed", None, "no_answer"),
        ("small", "h/9.jpg", 200, b"listed already", None, None, None),
    ]
    card = {"name": "Ox", "lang": "en", "set_code": "s"}
    responses = [
        (-1, "h/6.jpg", 200, b"old"),
        *((n, *case[1:4]) for n, case in enumerate(cases)),
    ]
    tables = {
        "card_records": [
            card | {"card_id": n, "collector_number": str(n), "image_uris": [case[:2]]}
            for n, case in enumerate(cases)
        ],
        "image_responses": [
            dict(zip(("response_id", "url", "status", "content"), response))
            for response in responses
        ],
        "image_files": [
            {"path": "cards/Ox/s_9.jpg", "size_bytes": 1, "modified_at": START}
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows, like=odd_dir)

    results = sorted(
        images.image_download_live(spark, str(tmp_path), out_dir).collect()
    )
    reasons = {
        row.url: row.reason for row in read_table(spark, out_dir, "fetch_log").collect()
    }
    actual = [(row.outcome, row.file_format, reasons[row.url]) for row in results]
    assert actual == [case[4:] for case in cases[:-1]]
    files = sorted(Path(out_dir, "images/cards/Ox").iterdir())
    assert [path.read_bytes() for path in files] == [
        row.file_bytes for row in results[:4]
    ]

    assert (
        sorted(images.image_download_live(spark, str(tmp_path), out_dir).collect())
        == results
    )
    assert read_table(spark, out_dir, "fetch_log").count() == 5


def test_audit_reports_first_failed_check_per_file(spark, tmp_path, out_dir):
    black_pixels = np.zeros((204, 146, 3), np.uint8)
    valid_png = png.encode(black_pixels)
    transposed_png = png.encode(black_pixels.swapaxes(0, 1))
    jpeg = convert_to_jpeg(spark, valid_png, 146, 204)
    # Synthetic files, some deliberately invalid.
    files = {
        "a.jpg": (b"", "other", None, None, "empty"),
        "b.jpg": (b"<html>", "other", None, None, "not_picture"),
        "c.png": (jpeg[:-2], "jpeg", None, None, "damaged"),
        "d.jpg": (transposed_png, "png", 204, 146, "wrong_ending"),
        "e": (jpeg, "jpeg", 146, 204, "wrong_ending"),
        "f.png": (transposed_png, "png", 204, 146, "wrong_size"),
        "g.JPEG": (jpeg, "jpeg", 146, 204, "ok"),
        "h.png": (valid_png, "png", 146, 204, "ok"),
    }
    (tmp_path / "images/deep/er").mkdir(parents=True)
    for name, (content, *_) in files.items():
        (tmp_path / "images/deep/er" / name).write_bytes(content)
    audit_df = images.image_store_audit(spark, str(tmp_path), out_dir)
    assert collect_sorted_rows(audit_df) == [
        (name, len(case[0]), *case[1:]) for name, case in files.items()
    ]
    faulty_rows = collect_sorted_rows(read_table(spark, out_dir, "faulty_images"))
    assert (
        faulty_rows
        == [(f"deep/er/{name}", case[-1]) for name, case in files.items()][:6]
    )


def test_repair_replaces_only_faulty_files(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    valid_png = png.encode(np.full((204, 146, 3), 90, np.uint8))
    large_png = png.encode(np.full((300, 400, 3), (200, 30, 90), np.uint8))
    jpeg = convert_to_jpeg(spark, valid_png, 146, 204)
    # Synthetic files and responses, some deliberately invalid: extension, file, status, body, expected results.
    cases = [
        (".png", valid_png, 200, large_png, "ok", "kept", None),
        (".JPG", b"", 200, jpeg, "empty", "copied", None),
        (".png", jpeg, 200, jpeg, "wrong_ending", "converted", None),
        (".png", large_png, 200, large_png, "wrong_size", "converted", None),
        (".jpeg", jpeg[:-9], 200, large_png, "damaged", "converted", None),
        (".png", b"<html>", 404, valid_png, "not_picture", "failed", "http_error"),
        (
            ".png",
            large_png,
            200,
            valid_png[:-1],
            "wrong_size",
            "failed",
            "broken_picture",
        ),
        (".gif", valid_png, 200, valid_png, "wrong_ending", "failed", "unknown_ending"),
        (".png", b"", None, None, "empty", "failed", "no_answer"),
        (".png", b"orphan", None, None, "not_picture", "failed", "no_url"),
    ]
    root = tmp_path / "elsewhere"
    urls = [f"h/{n}{case[0]}" for n, case in enumerate(cases)]
    (root / "cards/Ox").mkdir(parents=True)
    paths = [root / f"cards/Ox/s_{n}{case[0]}" for n, case in enumerate(cases)]
    for path, case in zip(paths, cases):
        path.write_bytes(case[1])
    card = {"name": "Ox", "lang": "en", "set_code": "s"}
    responses = [
        (-1, urls[5], 200, valid_png),
        *((n, urls[n], *cases[n][2:4]) for n in range(9)),
    ]
    tables = {
        "card_records": [
            card
            | {"card_id": n, "collector_number": str(n), "image_uris": [("small", url)]}
            for n, url in enumerate(urls[:-1])
        ],
        "image_responses": [
            dict(zip(("response_id", "url", "status", "content"), response))
            for response in responses
        ],
    }
    for name, rows in tables.items():
        write_rows(tmp_path / f"{name}.parquet", name, rows, like=odd_dir)

    results = sorted(
        images.image_store_repair(spark, str(tmp_path), out_dir, str(root)).collect()
    )
    reasons = {
        r.path: r.reason
        for r in read_table(spark, out_dir, "unrepaired_images").collect()
    }
    assert [(*row[2:4], reasons.get(row.path)) for row in results] == [
        case[4:] for case in cases
    ]
    for row, path, case in zip(results, paths, cases):
        is_replaced = row.outcome in ("copied", "converted")
        assert row.verdict_after == ("ok" if is_replaced else row.verdict_before)
        assert (
            row.file_bytes == path.read_bytes()
            and (row.file_bytes != case[1]) == is_replaced
        )
    assert (
        results[1].file_bytes == jpeg
        and (png.decode(results[3].file_bytes) == (200, 30, 90)).all()
    )

    # Serve the same responses from a fake server that records each request as a marker file.
    def fake_get(url, marker_dir=str(tmp_path)):
        Path(marker_dir, f"asked-{url[2]}").touch()
        return cases[urls.index(url)][2:4]

    monkeypatch.setattr(downloads, "TASKS_PER_CORE", 1)
    stats_before = [(path.stat().st_ino, path.stat().st_mtime_ns) for path in paths]
    images.image_store_repair(
        spark, str(tmp_path), out_dir, str(root), online=True, get=fake_get
    )
    assert [
        (path.stat().st_ino, path.stat().st_mtime_ns) for path in paths
    ] == stats_before
    assert sorted(path.name[-1] for path in tmp_path.glob("asked-*")) == list("5678")


def test_file_replacement_is_atomic(tmp_path):
    class FailingRenameFileSystem(fs.LocalFileSystem):
        def move(self, temp_path, target_path):
            assert (Path(temp_path).read_bytes(), Path(target_path).read_bytes()) == (
                b"new",
                b"old",
            )
            raise OSError("stopped")

    (tmp_path / "a").write_bytes(b"old")
    assert (
        file_store._store(FailingRenameFileSystem(), str(tmp_path), "a", b"new", True)
        == "failed"
    )
    with (tmp_path / "a").open("rb") as reader:
        file_store._store(fs.LocalFileSystem(), str(tmp_path), "a", b"new", True)
        assert (reader.read(), (tmp_path / "a").read_bytes()) == (b"old", b"new")
