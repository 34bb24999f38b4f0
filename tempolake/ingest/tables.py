"""Bronze ingestion settings for the source tables."""

from tempolake.ingest.incremental import IngestSpec
from tempolake.model import STAR

# Declared maximum length of a play's `device_type`, in characters.
DEVICE_TYPE_LENGTH = 50

INGEST_SPECS = {table: IngestSpec(table.name, table.change_column) for table in STAR}
