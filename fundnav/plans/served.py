"""What the publication gate serves in a warehouse, for the jobs that read it."""

from fundnav.plans.layers import MODEL_TABLES, stored_name
from fundnav.quality.checks import ChecksFailed
from fundnav.sources.extracts import micros_to_datetime
from fundnav.sources.ledger import RunLedger
from fundnav.sources.warehouse import Warehouse

# The owner name under which the gate claims the ten model tables.
GATE_OWNER = "the publication gate"

PUBLICATION_RUNS = "audit/publication_runs"


def is_gated(warehouse: Warehouse) -> bool:
    return GATE_OWNER in warehouse.owners.values() or PUBLICATION_RUNS in warehouse


def get_published_extract(warehouse: Warehouse) -> int | None:
    """Return the timestamp of the published extract, which is the latest one that passed its checks."""
    outcomes = RunLedger(warehouse, PUBLICATION_RUNS).entries()
    return max(
        (
            extract_time
            for extract_time, outcome in outcomes.items()
            if not outcome["failures"]
        ),
        default=None,
    )


def candidate_root(warehouse: Warehouse, extract_time: int) -> str:
    """Return the path where an extract is built and tested. Check results and offenders stay there, published or not."""
    return f"{warehouse.root}/candidates/{micros_to_datetime(extract_time):%Y%m%dT%H%M%S.%f}"


def is_serving_extract(warehouse: Warehouse, extract_time: int) -> bool:
    """Return whether all ten model tables point to the files of the extract's candidate build."""
    root = f"{candidate_root(warehouse, extract_time)}/"
    table_names = map(stored_name, MODEL_TABLES)
    return all(
        name in warehouse and warehouse.folder(name).startswith(root)
        for name in table_names
    )


def require_published(warehouse: Warehouse) -> int:
    """Return the published extract's timestamp. Raise if there is none, as a fallback to raw data would bypass the checks."""
    if (extract_time := get_published_extract(warehouse)) is None:
        raise ChecksFailed(
            f"No extract has passed its checks; see {PUBLICATION_RUNS} in {warehouse.root}."
        )
    return extract_time


def require_gated_marts(warehouse: Warehouse) -> None:
    """Raise unless the current model tables are the ones that passed the publication gate."""
    if not is_serving_extract(warehouse, require_published(warehouse)):
        raise ValueError(
            f"Tables of {warehouse.root} were replaced without passing the gate; run it to restore them."
        )
