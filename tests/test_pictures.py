"""All test images are synthetic, and the corrupt ones are corrupted deliberately."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from cardloom.cards import downloads
from cardloom.cards.downloads import resize_oversized_images
from cardloom.errors import ConfigurationError
from cardloom.functions import java_udfs
from cardloom.operators.pictures import decode_dimensions, resized
from cardloom.plans import images
from cardloom.sources.tables import create_literal_df, read_table
from tests import png
from tests.support import collect_by_key

PIXELS = np.random.default_rng(5).integers(0, 256, (11, 13, 3), np.uint8)


def build_png(
    width, height, bit_depth, colour_type, scanlines, interlace=0, palette=b""
):
    compressed = zlib.compress(bytes(scanlines))
    header = struct.pack(
        ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlace
    )
    idat_chunks = [b"IDAT" + compressed[:3], b"IDAT" + compressed[3:]]
    chunks = [
        b"IHDR" + header,
        *([b"PLTE" + palette] if palette else []),
        *idat_chunks,
        b"IEND",
    ]
    return png.SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4, "big")
        + chunk
        + zlib.crc32(chunk).to_bytes(4, "big")
        for chunk in chunks
    )


def make_filtered_scanlines(pixels):
    """Yield scanline bytes one at a time, cycling through the five PNG filter types by row."""
    bytes_per_pixel = pixels.shape[2]
    lines = np.pad(
        pixels.reshape(len(pixels), -1), ((1, 0), (bytes_per_pixel, 0))
    ).tolist()
    for y in range(1, len(lines)):
        yield y % 5
        for x in range(bytes_per_pixel, len(lines[y])):
            a, b, c = (
                lines[y][x - bytes_per_pixel],
                lines[y - 1][x],
                lines[y - 1][x - bytes_per_pixel],
            )
            paeth = min(
                (abs(a + b - c - v), order, v) for order, v in enumerate((a, b, c))
            )[2]
            yield (lines[y][x] - [0, a, b, (a + b) // 2, paeth][y % 5]) % 256


def convert_images(spark, contents, width=13, height=11, output_format="png"):
    df = create_literal_df(
        spark, [(content,) for content in contents], "content BINARY"
    )
    resized_col = resized(spark, col("content"), width, height, lit(output_format))
    return [row[0] for row in df.select(resized_col).collect()]


def convert_and_decode(spark, content, width=13, height=11):
    return png.decode(convert_images(spark, [content], width, height)[0].picture)


def convert_to_jpeg(spark, content, width=64, height=48):
    return convert_images(spark, [content], width, height, "jpeg")[0].picture


def test_decodes_all_scanline_filters_and_16_bit_rgba(spark):
    assert (
        convert_and_decode(
            spark, build_png(13, 11, 8, png.RGB, make_filtered_scanlines(PIXELS))
        )
        == PIXELS
    ).all()
    rgba16 = np.dstack([PIXELS, PIXELS[..., :1]]).repeat(2, axis=2)
    assert (
        convert_and_decode(
            spark, build_png(13, 11, 16, png.RGB_ALPHA, make_filtered_scanlines(rgba16))
        )
        == PIXELS
    ).all()


def test_decodes_interlaced_png(spark):
    passes = [PIXELS[y::dy, x::dx] for y, x, dy, dx in png.INTERLACE_PASSES[1]]
    scanlines = [
        byte for pass_pixels in passes for byte in make_filtered_scanlines(pass_pixels)
    ]
    assert (
        convert_and_decode(spark, build_png(13, 11, 8, png.RGB, scanlines, interlace=1))
        == PIXELS
    ).all()


def test_decodes_bit_packed_palette_and_greyscale_samples(spark):
    scanline = [0, 0b10_00_01_00]
    colours = convert_and_decode(
        spark, build_png(3, 1, 2, png.PALETTE, scanline, palette=bytes(range(9))), 3, 1
    )
    assert colours.tolist() == [[[6, 7, 8], [0, 1, 2], [3, 4, 5]]]
    for bit_depth, samples in [(2, scanline), (8, [0, 170, 0, 85])]:
        grey = convert_and_decode(
            spark, build_png(3, 1, bit_depth, png.GREY, samples), 3, 1
        )
        assert grey[0, :, 0].tolist() == [170, 0, 85]


def test_truncated_or_corrupted_png_returns_null(spark):
    encoded = png.encode(PIXELS)
    truncated = [encoded[:i] for i in range(len(encoded))]
    corrupted = [
        encoded[:i] + bytes([byte ^ 1]) + encoded[i + 1 :]
        for i, byte in enumerate(encoded)
    ]
    assert set(convert_images(spark, truncated + corrupted)) == {None}


def test_jpeg_round_trips_and_truncated_jpeg_returns_null(spark):
    y, x = np.mgrid[:48, :64]
    gradient = np.dstack([4 * x, 5 * y, 255 - 2 * x]).astype(np.uint8)
    jpeg = convert_to_jpeg(spark, png.encode(gradient))
    assert jpeg.startswith(b"\xff\xd8\xff")
    assert (
        np.abs(convert_and_decode(spark, jpeg, 64, 48) - gradient.astype(int)).mean()
        < 3
    )
    assert set(convert_images(spark, [jpeg[:i] for i in range(len(jpeg))])) == {None}


def test_malformed_png_returns_null(spark):
    malformed_cases = [
        (2, 2, 8, png.GREY, [0, 1, 1]),
        (1, 1, 8, png.GREY, [9, 1]),
        (1, 1, 8, png.PALETTE, [0, 1]),
        (1, 1, 8, 5, [0, 1]),
        (100_000, 100_000, 8, png.GREY, [0]),
    ]
    assert (
        convert_images(spark, [build_png(*args) for args in malformed_cases])
        == [None] * 5
    )


@pytest.mark.parametrize("width, height", [(5, 4), (13, 11), (30, 2), (2, 30)])
def test_resampling_matches_upsample_then_average(spark, width, height):
    upsampled = PIXELS.repeat(height, axis=0).repeat(width, axis=1)
    expected = upsampled.reshape(height, 11, width, 13, 3).mean(axis=(1, 3))
    assert (
        np.abs(
            convert_and_decode(spark, png.encode(PIXELS), width, height) - expected
        ).max()
        < 0.501
    )


def test_resizes_50_megapixel_image(spark):
    scanlines = np.zeros((7100, 7101), np.uint8)
    scanlines[3550:, 1::2] = 1
    large_png = build_png(
        7100, 7100, 8, png.PALETTE, scanlines, palette=bytes([0, 0, 10, 200, 100, 10])
    )
    df = create_literal_df(
        spark, [("large", large_png)], "size_label STRING, content BINARY"
    )
    row = resize_oversized_images(df).first()
    assert (row.status, *row[-3:]) == (
        "resized",
        approx(50, abs=0.1),
        approx(25, abs=0.1),
        10,
    )
    assert png.decode(row.thumbnail)[[101, 102], :, 0].mean(axis=1) == approx(
        [0, 100], abs=0.2
    )


def test_missing_java_codecs_raise_configuration_error(spark, tmp_path, monkeypatch):
    # This stub class imports a package that no Java runtime provides.
    (tmp_path / "Absent.java").write_text(
        "import javax.absent.Codec; public class Absent {}"
    )
    monkeypatch.setattr(java_udfs, "__file__", str(tmp_path / "module.py"))
    with pytest.raises(ConfigurationError, match="java.desktop"):
        java_udfs.call_java_udf(spark, "Absent", "INT")


def test_corrupt_image_does_not_affect_other_rows(spark):
    valid_png = png.encode(PIXELS)
    rows = [
        (1, "large", valid_png),
        (2, "normal", valid_png[:-20]),
        (3, "normal", b""),
        (4, "normal", b"<html>"),
        (5, "small", None),
        (6, "small", b""),
        (7, "other", b"<html>"),
    ]
    df = create_literal_df(spark, rows, "id INT, size_label STRING, content BINARY")
    results = collect_by_key(resize_oversized_images(df, "id"))
    assert [results[i].status for i in range(1, 8)] == ["resized"] + ["failed"] * 4 + [
        "copied"
    ] * 2
    assert [results[i].thumbnail for i in range(2, 8)] == [None] * 4 + [b"", b"<html>"]
    assert {results[i][3:] for i in range(2, 8)} == {(None,) * 5}


def test_thumbnails_preserve_mean_colour(spark, medium_dir):
    sources = collect_by_key(read_table(spark, medium_dir, "image_bodies"))
    results = collect_by_key(images.image_thumbnail_resize(spark, medium_dir))
    assert results.keys() == sources.keys()
    resized_rows = [row for row in results.values() if row.status == "resized"]
    assert resized_rows
    for row in resized_rows:
        pixels = png.decode(row.thumbnail)
        assert pixels.shape[:2] == (row.height, row.width) == (204, 146)
        assert row[-3:] == approx(pixels.mean(axis=(0, 1)))
        source_pixels = png.decode(sources[row.image_id].content)
        assert row[-3:] == approx(source_pixels.mean(axis=(0, 1)), abs=1)


def test_decode_dimensions_skips_resize_but_validates_last_scanline(spark):
    scanlines = list(make_filtered_scanlines(PIXELS))
    rows = [(build_png(13, 11, 8, 2, data),) for data in (scanlines, scanlines[:-1])]
    dimensions_col = decode_dimensions(spark, col("content"))
    complete, truncated = (
        create_literal_df(spark, rows, "content BINARY")
        .select(dimensions_col)
        .collect()
    )
    assert complete[0] == (13, 11, None, None, None, None) and truncated[0] is None


@pytest.mark.parametrize("width, height", [(13, 11), (4, 3), (1, 1), (30, 7), (5, 26)])
def test_resize_uses_area_averaging_at_any_scale(spark, width, height):
    df = create_literal_df(
        spark,
        [(build_png(13, 11, 8, 2, make_filtered_scanlines(PIXELS)),)],
        "content BINARY",
    )
    result = df.select(
        resized(spark, col("content"), width, height, lit("png"))
    ).first()[0]
    upsampled = PIXELS.repeat(height, axis=0).repeat(width, axis=1)
    expected = upsampled.reshape(height, 11, width, 13, 3).mean(axis=(1, 3))
    assert (png.decode(bytes(result.picture)) == np.rint(expected)).all()


@pytest.mark.usefixtures("as_if_large")
def test_fetch_from_large_recording_returns_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(downloads, "ANSWERS_PER_TASK", 10, raising=False)
    # Skew the input: half of the synthetic paths share one image URL.
    pending_df = spark.range(1000).selectExpr(
        "string(id) AS path", "string(least(id, 500)) AS url"
    )
    responses_df = spark.range(501).selectExpr(
        "id AS response_id",
        "string(id) AS url",
        "200 AS status",
        "binary(string(id)) AS content",
    )
    partitions = (
        downloads.fetch_from_recording(pending_df, responses_df).rdd.glom().collect()
    )
    assert (
        sum(
            row.content.decode() == row.url
            for partition in partitions
            for row in partition
        )
        == 1000
    )
    assert max(map(len, partitions)) <= 50
