"""Jobs that restate and roll forward the stored stock balances."""

from __future__ import annotations

from datetime import date

from tillhouse.jobs.loads import STAGING, date_staged_lines, get_pending_rows
from tillhouse.periods import Period, date_key
from tillhouse.plans import balances as plans
from tillhouse.plans.balances import RestatementRules
from tillhouse.schemas import MOVEMENT_LINES
from tillhouse.storage.lake import Lake
from tillhouse.storage.workspace import materialize


def restate_balances(
    lake: Lake, as_of: date, rules: RestatementRules = RestatementRules()
) -> None:
    """Apply backdated staged movements to the balances, processing each batch exactly once.

    Lines with unparseable numbers are written to ``exceptions/restatement``.
    """
    staging = lake.staging(MOVEMENT_LINES)
    balances = lake.balances()
    batch = get_pending_rows(staging, balances)
    if batch is None:
        return
    dated_lines = date_staged_lines(lake, batch).select(*rules.line_fields())
    backdated_lines = materialize(
        plans.filter_closed_period(dated_lines, as_of, include_month_end=True),
        "back-dated",
    )
    lake.save(
        "exceptions/restatement",
        plans.find_unparseable_in_restatement(backdated_lines, as_of, rules),
    )
    balances.overwrite(
        plans.restate_balances(balances.read(), backdated_lines, as_of, rules),
        {STAGING: staging.version},
    )


def roll_balances_forward(
    lake: Lake, as_of: date, *, signed_opening: bool = False
) -> None:
    """Close last month. Rows with unreadable numbers are listed in ``exceptions/roll_forward``.

    Only the months that some balance lacks are opened, once.

    If neither table has changed since that month was closed, nothing is done and the list stays as it is.
    """
    history = lake.history(MOVEMENT_LINES)
    balances = lake.balances()
    watermarks = {
        "closed_month": date_key(Period.last_month(as_of).last),
        "closed_history": history.version,
    }
    balances_unchanged = balances.mark("closed_version") == balances.version
    if balances_unchanged and all(
        balances.mark(name) == value for name, value in watermarks.items()
    ):
        return
    lines = history.read(plans.get_open_period(balances.read(), as_of).months())
    monthly_movements = materialize(plans.aggregate_monthly_movements(lines), "monthly")
    open_months = plans.join_open_months(
        balances.read(), monthly_movements, as_of, signed_opening=signed_opening
    )
    closing_balances = materialize(
        plans.compute_closing_balances(open_months), "closing"
    )
    lake.save(
        "exceptions/roll_forward",
        plans.find_unparseable_in_roll_forward(
            balances.read(), monthly_movements, closing_balances
        ),
    )
    updated_balances = plans.apply_closing_balances(
        balances.read(), closing_balances, as_of
    )
    balances.overwrite(
        updated_balances, {**watermarks, "closed_version": balances.version + 1}
    )
