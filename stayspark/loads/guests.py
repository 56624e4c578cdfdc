"""Load guest profiles."""

from pyspark.sql import DataFrame

from stayspark.loads.landing import validation_errors, read_feed
from stayspark.loads.records import build_audit_changes, build_insert_rows
from stayspark.model.core import GUESTS
from stayspark.model.raw import GUEST_FEED
from stayspark.operators import screening
from stayspark.operators.conform import assign_keys
from stayspark.shared_folder import checkpoint, stage
from stayspark.sources.warehouse import Append, JobStep, Warehouse


def validate_guests(landing: DataFrame, stored: DataFrame) -> DataFrame:
    """Mark each landing guest ``invalid``, ``skipped``, ``email_conflict`` or ``inserted``."""
    typed = assign_keys(read_feed(landing, GUEST_FEED), GUESTS)
    rows = checkpoint(
        screening.reject(
            screening.init_outcomes(typed), "invalid", validation_errors(GUEST_FEED)
        )
    )
    rows = stage(screening.skip_known(rows, stored, GUESTS))
    return screening.finalize_outcomes(screening.refuse_shared_emails(rows, stored))


def load_guests(
    warehouse: Warehouse, landing: DataFrame, step: JobStep | None = None
) -> DataFrame:
    """Insert valid landing guests, quarantine rejected ones, and return every row's outcome."""
    outcomes = validate_guests(landing, warehouse.read(GUESTS))
    warehouse.commit(
        Append(GUESTS, build_insert_rows(outcomes, GUESTS)),
        *build_audit_changes(warehouse, GUEST_FEED.source, landing, outcomes),
        step=step,
    )
    return outcomes
