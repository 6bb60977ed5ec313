"""A reference PNG codec based on the public specification, independent of the library's codec."""

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
IHDR_FORMAT = ">IIBBBBB"
MAX_PIXELS = 50_000_000

# Colour types, mapped to their channel count and allowed bit depths.
GREY = 0
RGB = 2
PALETTE = 3
GREY_ALPHA = 4
RGB_ALPHA = 6
COLOUR_TYPE_LAYOUTS = {
    GREY: (1, (1, 2, 4, 8, 16)),
    RGB: (3, (8, 16)),
    PALETTE: (1, (1, 2, 4, 8)),
    GREY_ALPHA: (2, (8, 16)),
    RGB_ALPHA: (4, (8, 16)),
}

# The passes of each interlace method: first row, first column, row step, column step.
INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def decode(content: bytes) -> np.ndarray:
    """Decode a PNG into a height x width x 3 uint8 array, ignoring transparency.

    Raises ``ValueError`` if the input is not a complete, valid PNG.
    """
    try:
        return _decode(_parse_chunks(content))
    except (KeyError, IndexError, struct.error, zlib.error) as error:
        raise ValueError(f"Damaged PNG: {error!r}") from error


def encode(pixels: np.ndarray) -> bytes:
    """Encode a height x width x 3 uint8 array as an RGB PNG."""
    height, width, _ = pixels.shape
    scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = [
        b"IHDR" + struct.pack(IHDR_FORMAT, width, height, 8, RGB, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines.tobytes()),
        b"IEND",
    ]
    return SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    if not content.startswith(SIGNATURE):
        raise ValueError("Not a PNG.")
    chunks: dict[bytes, bytearray] = {}
    start = len(SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("Damaged PNG: wrong checksum.")
        chunks.setdefault(chunk_type, bytearray()).extend(content[start + 8 : end])
        start = end + 4
    return chunks


def _decode(chunks: dict[bytes, bytearray]) -> np.ndarray:
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        IHDR_FORMAT, chunks[b"IHDR"]
    )
    channels, allowed_depths = COLOUR_TYPE_LAYOUTS[colour_type]
    if depth not in allowed_depths or not 0 < width * height <= MAX_PIXELS:
        raise ValueError(f"Unsupported PNG: {width}x{height} pixels of {depth} bits.")

    samples = np.empty((height, width, channels), np.uint8)
    decompressor = zlib.decompressobj()
    compressed = chunks[b"IDAT"]
    for row, col, row_step, col_step in INTERLACE_PASSES[interlace]:
        target = samples[row::row_step, col::col_step]
        if target.size:
            n_lines, n_samples = len(target), target[0].size
            line_bytes = 1 + (n_samples * depth + 7) // 8
            raw = np.frombuffer(
                decompressor.decompress(compressed, n_lines * line_bytes), np.uint8
            )
            compressed = decompressor.unconsumed_tail
            lines = _unfilter(
                raw.reshape(n_lines, line_bytes), max(1, channels * depth // 8)
            )
            target[:] = _unpack_samples(lines, depth)[:, :n_samples].reshape(
                target.shape
            )

    if colour_type == PALETTE:
        palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        return palette.take(samples[..., 0], axis=0)
    if colour_type in (GREY, GREY_ALPHA):
        return samples[..., :1].repeat(3, axis=2) * np.uint8(
            255 // (2 ** min(depth, 8) - 1)
        )
    return samples[..., :3]


def _unpack_samples(lines: np.ndarray, depth: int) -> np.ndarray:
    """Unpack scanlines to one byte per sample, keeping the high byte of 16-bit samples."""
    if depth >= 8:
        return lines[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
    return ((lines[..., None] >> shifts) & (2**depth - 1)).reshape(len(lines), -1)


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the scanline filters, vectorized per anti-diagonal as its pixels are independent."""
    filters = scanlines[:, :1]
    residuals = scanlines[:, 1:]
    if not filters.any():
        return residuals
    residuals = residuals.reshape(len(scanlines), -1, bytes_per_pixel)
    height, width, _ = residuals.shape
    padded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, upper_left = neighbours = np.stack(
            [padded[y + 1, x], padded[y, x + 1], padded[y, x]]
        )
        paeth = (
            np.abs(left + up - upper_left - neighbours)
            .argmin(axis=0)
            .choose(neighbours)
        )
        predicted = filters[y].choose([0, left, up, (left + up) // 2, paeth])
        padded[y + 1, x + 1] = (residuals[y, x] + predicted) & 0xFF
    return padded[1:, 1:].astype(np.uint8).reshape(height, -1)
