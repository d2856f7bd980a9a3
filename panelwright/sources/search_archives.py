"""Read monthly search extracts and search dictionaries from zip archives."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.operators.ordering import first_row_per_key
from panelwright.operators.reshape import union_with_labels
from panelwright.sources.archives import (
    list_members,
    order_by_latest_delivery,
    read_members,
)
from panelwright.sources.storage import checkpoint

# Column mappings per file kind: (target column, CSV header, data type).
SEARCH_FILES = {
    "activity": (
        ("subject_id", "SubjectID", "bigint"),
        ("category1_id", "Category1ID", "bigint"),
        ("category2_id", "Category2ID", "bigint"),
        ("category3_id", "Category3ID", "bigint"),
        ("brand_id", "BrandID", "bigint"),
        ("resource_type", "ResourceType", "string"),
        ("weight", "Weight", "double"),
        ("search_month", "month", "date"),
    ),
    "socdem_dict": (
        ("subject_id", "SubjectID", "bigint"),
        ("sex", "Sex", "string"),
        ("age_group", "Age_group", "string"),
        ("income", "Income", "string"),
        ("region", "Region", "string"),
        ("search_month", "month", "date"),
    ),
    "brand_dict": (
        ("master_brand_id", "MasterBrandID", "bigint"),
        ("brand_id", "BrandID", "bigint"),
        ("brand", "Brand", "string"),
    ),
    "cat_dict": (
        ("category1_id", "Category1ID", "bigint"),
        ("category2_id", "Category2ID", "bigint"),
        ("category3_id", "Category3ID", "bigint"),
        ("category1", "Category1", "string"),
        ("category2", "Category2", "string"),
        ("category3", "Category3", "string"),
        ("dashboard_category", "DashboardCategory", "string"),
    ),
}
DICTIONARIES = ("brand_dict", "cat_dict")


def get_extract_schema(kind: str) -> str:
    return ", ".join(
        [
            "extract string",
            *[f"{column} {data_type}" for column, _, data_type in SEARCH_FILES[kind]],
        ]
    )


class SearchArchives:
    """The latest version of each extract and dictionary in the delivered zip files.

    Extracts are deduplicated by base file name, keeping the latest delivery. Each dictionary is a
    snapshot, taken from the archive with the latest timestamp in its name.
    """

    def __init__(self, deliveries: DataFrame, months: Sequence[date] = ()) -> None:
        self._deliveries = deliveries
        kind = F.regexp_extract("extract", f"^({'|'.join(SEARCH_FILES)}).*\\.csv$", 1)
        members = (
            list_members(deliveries, "zip")
            .withColumns(
                {
                    "extract": F.lower(F.substring_index("member", "/", -1)),
                    "file_name": F.lower("file_name"),
                }
            )
            .withColumn("kind", kind)
            .where(F.col("kind") != "")
        )
        is_snapshot = F.col("kind").isin(list(DICTIONARIES))
        if months:
            month = F.regexp_extract("extract", r"\d{4}-\d{2}-\d{2}", 0)
            members = members.where(month.isin(["", *map(str, months)]) | is_snapshot)
        candidates = members.where(
            ~is_snapshot | F.col("file_name").startswith(F.concat("kind", F.lit("-")))
        ).withColumns(
            {
                "slot": F.when(is_snapshot, F.col("kind")).otherwise(F.col("extract")),
                "stamp": F.when(is_snapshot, F.struct("file_name", "file_id")),
            }
        )
        latest_members = first_row_per_key(
            candidates, [F.desc("stamp"), *order_by_latest_delivery()], ["slot"]
        )
        self._current = checkpoint(
            latest_members.select(
                "kind", "extract", "delivered_at", "file_id", "member", "location"
            )
        )

    def members(self, kind: str) -> DataFrame:
        return self._current.where(F.col("kind") == kind)

    def count_members(self, required: Sequence[str]) -> dict[str, int]:
        """Count members per kind. Raises ``DataError`` listing any ``required`` kinds that are missing."""
        counts = self._current.agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in SEARCH_FILES]
        ).first()
        missing = [kind for kind in required if not counts[kind]]
        if missing:
            raise DataError(
                f"no readable archive of these kinds was delivered: {', '.join(missing)}"
            )
        return counts.asDict()

    def read(
        self, kind: str, count: int, members: DataFrame | None = None
    ) -> DataFrame:
        """Read ``members`` (default: all of this kind) as typed rows with an ``extract`` column.

        ``count`` is the number of members being read.
        """
        columns = {column: header for column, header, _ in SEARCH_FILES[kind]}
        selected_members = self.members(kind) if members is None else members
        raw_df = read_members(
            self._deliveries, selected_members, ["extract"], columns, count
        )
        return raw_df.withColumns(
            {
                column: F.col(column).cast(data_type)
                for column, _, data_type in SEARCH_FILES[kind]
            }
        )

    def dictionary(self) -> DataFrame:
        """Return the latest brand and category dictionaries in the ``search_dict`` schema."""
        brands, categories = (
            self.read(kind, count=1).drop("extract") for kind in DICTIONARIES
        )
        return union_with_labels("kind", {"brand": brands, "category": categories})
