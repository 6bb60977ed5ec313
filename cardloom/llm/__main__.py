"""``python -m cardloom.llm JOB DATA_DIR``: the CLI entry point, with the corpus jobs registered."""

import sys

from cardloom.cli import main
from cardloom.llm import jobs
from cardloom.registry import job

if __name__ == "__main__":
    for function in (
        jobs.boilerplate_line_removal,
        jobs.document_packing,
        jobs.document_pieces,
        jobs.document_quality,
        jobs.document_runs,
        jobs.near_duplicate_documents,
        jobs.nearest_embeddings,
        jobs.page_archive,
        jobs.page_main_text,
        jobs.tokenizer_alignment,
        jobs.whole_document_packing,
    ):
        job(function)
    sys.exit(main())
