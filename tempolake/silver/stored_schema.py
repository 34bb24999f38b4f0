"""Persist and evolve the schema inferred from a table's bronze files."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from tempolake.ingest.bronze import Bronze, Delivery
from tempolake.lake import Location
from tempolake.lake.schemas import merge_schemas


@dataclass(frozen=True)
class StoredSchema:
    """The merged schema, and the file layouts already merged into it."""

    schema: StructType = field(default_factory=StructType)
    layouts: list[str] = field(default_factory=list)

    def absorb(self, bronze: Bronze, deliveries: Sequence[Delivery]) -> "StoredSchema":
        """Return a copy with the deliveries' schemas merged in, reading one file per new layout."""
        schema, layouts = self.schema, list(self.layouts)
        for layout, layout_deliveries in bronze.by_layout(deliveries).items():
            if layout not in layouts:
                schema = merge_schemas(
                    schema, bronze.infer_schema(layout_deliveries[0])
                )
                layouts.append(layout)
        return StoredSchema(schema, layouts)


def evolve_schema(
    schema_file: Location, bronze: Bronze, deliveries: Sequence[Delivery]
) -> StructType:
    """Merge any new layouts into the schema stored in `schema_file`, and return that schema."""
    stored_json = schema_file.read_json() or {
        "schema": StructType().jsonValue(),
        "layouts": [],
    }
    previous = StoredSchema(
        StructType.fromJson(stored_json["schema"]), stored_json["layouts"]
    )
    evolved = previous.absorb(bronze, deliveries)
    if evolved != previous:
        schema_file.replace_json(
            {"schema": evolved.schema.jsonValue(), "layouts": evolved.layouts}
        )
    return evolved.schema
