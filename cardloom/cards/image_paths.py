"""Build card image paths: ``cards/<name>/<set>_<number>[_<face>]<extension>``.

Existing image directories follow two slightly different naming conventions, and both are preserved.
Download paths strip '★' from names and take the extension from the fetched URL. Metadata paths
keep '★' and take the extension from the 'normal' URL. ``image_audits.find_path_mismatches``
reports the cards for which the two differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode_outer,
    transform,
    when,
    zeroifnull,
)

from cardloom.cards.records import eligibility_rules
from cardloom.functions.lists import empty_string_array
from cardloom.functions.paths import (
    file_path,
    first_available_key,
    safe_name,
    url_extension,
)
from cardloom.functions.values import default_if_null
from cardloom.operators.cleaning import filter_valid_rows

IMAGE_ROOT = "cards"
# The sizes to download, in order of preference, and the defaults for missing file name parts.
IMAGE_SIZES = ("small", "normal", "large")
UNKNOWN_SET = "unknown_set"
UNKNOWN_NUMBER = "unknown_number"
DEFAULT_EXTENSION = ".jpg"
STAR = "★"


def expected_image_paths() -> Column:
    """Return the image paths that the metadata expects for a record, in face order."""

    def build_path(uris: Column, face_name: Column) -> Column:
        extension = default_if_null(url_extension(uris["normal"]), DEFAULT_EXTENSION)
        return when(uris.isNotNull(), _image_path(face_name, extension, also_keep=STAR))

    face_paths = transform(
        "card_faces",
        lambda face, i: build_path(face["image_uris"], _face_name(face, i + 1)),
    )
    card_uris = col("image_uris")
    return when(
        card_uris.isNotNull(), array(build_path(card_uris, lit(None)))
    ).otherwise(
        array_distinct(array_compact(coalesce(face_paths, empty_string_array())))
    )


def build_download_slots(records: DataFrame, *keep: str) -> DataFrame:
    """Return one row (a slot) for each image required by an eligible record.

    ``face_no`` is 0 for the card-level image and starts at 1 for its faces. ``image_size``, ``url``
    and ``path`` are null when no size is available. Columns named in ``keep`` are passed through.
    """
    eligible_df = filter_valid_rows(records, eligibility_rules()).filter(
        col("name").isNotNull()
    )
    faces = when(col("image_uris").isNull(), col("card_faces"))
    face = col("face")
    face_no = zeroifnull(col("position") + 1)
    uris = coalesce("image_uris", face["image_uris"])
    face_name = when(face_no > 0, _face_name(face, face_no))
    url = col("url")
    return (
        eligible_df.filter(~array_size(faces).eqNullSafe(0))
        .select("*", posexplode_outer(faces).alias("position", "face"))
        .withColumn("image_size", first_available_key(uris, IMAGE_SIZES))
        .withColumn("url", uris[col("image_size")])
        .select(
            "card_id",
            face_no.alias("face_no"),
            "image_size",
            url,
            when(url.isNotNull(), _image_path(face_name, url_extension(url))).alias(
                "path"
            ),
            *keep,
        )
    )


def _face_name(face: Column, face_no: Column) -> Column:
    return coalesce(face["name"], concat(lit("face"), face_no))


def _image_path(face_name: Column, extension: Column, also_keep: str = "") -> Column:
    stem = concat_ws(
        "_",
        default_if_null(col("set_code"), UNKNOWN_SET),
        default_if_null(col("collector_number"), UNKNOWN_NUMBER),
        safe_name(face_name, also_keep),
    )
    folder = safe_name(col("name"), also_keep)
    return file_path(IMAGE_ROOT, folder, concat(stem, extension))
