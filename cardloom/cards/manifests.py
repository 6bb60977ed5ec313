"""Look up download URIs in the source's daily manifests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, nullifzero, try_element_at, when

from cardloom.errors import MissingInputError
from cardloom.functions.values import null_if_empty

# The manifest entry type of the full card dump.
CARD_DUMP_ENTRY_TYPE = "default_cards"


def find_downloads(
    manifests: DataFrame, entry_type: str = CARD_DUMP_ENTRY_TYPE
) -> DataFrame:
    """Find each manifest's first ``entry_type`` entry; ``outcome`` is 'ok', 'no_uri' or 'no_entry'."""
    entry_no = nullifzero(array_position("entries.type", entry_type)).cast("int")
    uri = null_if_empty(try_element_at("entries.download_uri", entry_no))
    outcome = (
        when(entry_no.isNull(), "no_entry").when(uri.isNull(), "no_uri").otherwise("ok")
    )
    return manifests.select(
        "manifest_id",
        entry_no.alias("entry_no"),
        outcome.alias("outcome"),
        uri.alias("download_uri"),
    )


def get_download_uri(
    manifests: DataFrame, manifest_id: int, entry_type: str = CARD_DUMP_ENTRY_TYPE
) -> str:
    """Return one manifest's download URI, or raise ``MissingInputError`` with the reason."""
    row = find_downloads(
        manifests.filter(col("manifest_id") == manifest_id), entry_type
    ).first()
    outcome = row.outcome if row else "no_manifest"
    if outcome != "ok":
        raise MissingInputError(
            f"No '{entry_type}' address in manifest {manifest_id}: {outcome}."
        )
    return row.download_uri
