"""The two sales feeds and the staging layer, which stores all source fields as strings."""

from dataclasses import dataclass
from functools import cached_property

from martwright.model.table import BIGINT, INT, TEXT, TIMESTAMP, Table

# Source fields in file order. The customer name fields go between these two groups.
_ORDER_FIELDS = (
    "ordernumber",
    "quantityordered",
    "price_each",
    "cogs_each",
    "total_sales",
    "orderdate",
    "status",
    "qtr",
    "month",
    "year",
    "product_group",
    "product_group_code",
    "productcode",
)
_CUSTOMER_FIELDS = (
    "customercode",
    "customertype",
    "postalcode",
    "address",
    "city",
    "country",
    "discount_code",
    "discount_rate",
    "payment_code",
    "payment_method",
)


@dataclass(frozen=True)
class Feed:
    """A source of sales records.

    Attributes:
        name: Feed name, also used as its directory name in an inbox.
        rank: Position in ``FEEDS``. On conflict, the lowest rank usually takes precedence.
        source_system: Lineage tag for entity rows loaded from this feed.
        discount_system: Lineage tag that the discount entity uses instead of ``source_system``.
        name_fields: Fields that hold the customer's name.
        tracked: Fields that a later delivery of the same order may overwrite.
    """

    name: str
    rank: int
    source_system: str
    discount_system: str
    name_fields: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """The field names in file order."""
        return _ORDER_FIELDS + self.name_fields + _CUSTOMER_FIELDS

    @property
    def source_entity(self) -> str:
        """The lineage tag identifying the staging table an entity row came from."""
        return self.table.name.upper()

    @property
    def load_name(self) -> str:
        """The name used to log this feed's file loads."""
        return f"{self.table.name}_load_csv"

    @cached_property
    def table(self) -> Table:
        """The feed's staging table."""
        columns = {**dict.fromkeys(self.fields, TEXT), "refresh_dt": TIMESTAMP}
        return Table(f"src_{self.name}_sales", columns)

    @cached_property
    def unnumbered(self) -> Table:
        """The table where deduplication writes staged rows that have no order number."""
        return Table(f"{self.table.name}_unnumbered", self.table.columns)

    @cached_property
    def file_log(self) -> Table:
        """The feed's audit table, with one row per file load attempt."""
        columns = {
            "id": BIGINT,
            "file_path": TEXT,
            "proc_name": TEXT,
            "rows_inserted": BIGINT,
            "rows_updated": BIGINT,
            "outcome": TEXT,
            "status": TEXT,
            "logged_at": TIMESTAMP,
        }
        return Table(f"{self.name}_file_log", columns, "id", ("file_path",))

    @cached_property
    def quarantine(self) -> Table:
        """The table of records from rejected files. Malformed ones set ``problem`` and ``text``."""
        lineage_columns = {
            "file_path": TEXT,
            "delivered_at": TIMESTAMP,
            "position": BIGINT,
        }
        text_columns = dict.fromkeys(("problem", "text", *self.fields), TEXT)
        return Table(f"{self.name}_quarantine", lineage_columns | text_columns)


COMPANY = Feed(
    name="company",
    rank=0,
    source_system="SA_COMPANY_SALES",
    discount_system="SA_SALES_COMPANIES",
    name_fields=("customername",),
    tracked=("price_each", "cogs_each"),
)
INDIVIDUAL = Feed(
    name="individual",
    rank=1,
    source_system="SA_INDIVIDUAL_SALES",
    discount_system="SA_SALES_INDIVIDUALS",
    name_fields=("customer_name", "customer_surname"),
    tracked=("price_each", "cogs_each", "customer_surname"),
)
FEEDS = (COMPANY, INDIVIDUAL)
STAGING_TABLES = tuple(feed.table for feed in FEEDS)

ALL_FIELDS = (
    _ORDER_FIELDS + COMPANY.name_fields + INDIVIDUAL.name_fields + _CUSTOMER_FIELDS
)

# Union of both staging tables, never materialized. Fields missing from a feed are null.
STAGED_ROWS = Table(
    "staged_rows",
    {
        "feed": TEXT,
        "feed_rank": INT,
        **dict.fromkeys(ALL_FIELDS, TEXT),
        "refresh_dt": TIMESTAMP,
    },
)

# Archive of delivered files, including their full content.
FEED_FILES = Table(
    "feed_files",
    {"file_path": TEXT, "feed": TEXT, "delivered_at": TIMESTAMP, "content": TEXT},
)
