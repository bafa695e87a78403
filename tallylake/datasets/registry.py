"""Dataset registry: look up datasets by name and list those available in a lake."""

from collections.abc import Iterable

from tallylake.datasets.agent_hours import AGENT_HOURS
from tallylake.datasets.api_audit import API_AUDIT
from tallylake.datasets.chat import CHAT_ACTIVITY, CHAT_ACTIVITY_LATEST_RATING
from tallylake.datasets.index_storage import INDEX_STORAGE
from tallylake.datasets.kb_sync import KB_SYNC
from tallylake.datasets.spec import Dataset
from tallylake.sources.lake import Lake

DASHBOARD_DATASETS = (CHAT_ACTIVITY, AGENT_HOURS, INDEX_STORAGE, KB_SYNC, API_AUDIT)
DATASETS = (*DASHBOARD_DATASETS, CHAT_ACTIVITY_LATEST_RATING)


def get_dataset(name: str) -> Dataset:
    for dataset in DATASETS:
        if dataset.name == name:
            return dataset
    raise ValueError(
        f"Unknown dataset {name!r}. Available: {', '.join(d.name for d in DATASETS)}."
    )


def get_available_datasets(
    lake: Lake, candidates: Iterable[Dataset] = DATASETS
) -> list[Dataset]:
    """Return datasets with no missing tables, so disabling a source omits its datasets instead of breaking them."""
    return [dataset for dataset in candidates if not dataset.missing_tables(lake)]
