"""Sync the lake's warehouse tables to a relational database."""

from marketwake.periods import Days
from marketwake.storage.jdbc import JdbcWarehouse
from marketwake.storage.lake import Lake


def sync_warehouse_to_database(
    lake: Lake, database: JdbcWarehouse, days: Days | None = None, prefix: str = ""
) -> list[str]:
    """Upsert each existing warehouse table into the matching database table, and return the synced table names.

    Dimensions are loaded first to satisfy foreign key constraints. `days` filters the price, conflict and event
    facts. The oil fact's lineage columns are excluded because only the lake's own refresh needs them.
    """
    fact_tables = (
        lake.price_fact,
        lake.conflict_fact,
        lake.event_fact,
        lake.oil_fact,
        lake.brent_prices,
    )
    synced_tables = []
    for table in (lake.dim_date, lake.dim_ticker, *fact_tables):
        if table.exists():
            table_name = prefix + table.path.rpartition("/")[2]
            df = table.read(days if table.layout.date_column else None)
            if table is lake.oil_fact:
                df = df.select(*table.layout.keys, "price")
            database.upsert(df, table_name, table.layout.keys)
            synced_tables.append(table_name)
    return synced_tables
