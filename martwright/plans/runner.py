"""Run loads and commit each one atomically, in order."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import CancelledError, Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial
from hashlib import sha256
from threading import Event, Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from martwright.model.feeds import STAGED_ROWS, STAGING_TABLES
from martwright.model.table import Table
from martwright.operators.frames import filter_sparse_rows
from martwright.plans.audit import failure_logged
from martwright.plans.load import Load, RowValidator
from martwright.session import run_concurrently
from martwright.sources.load_log import Draft, TableState
from martwright.sources.scratch import materialize
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Warehouse

PreCommitValidator = Callable[[Warehouse, Draft, Tables], None]
_PendingWrites = Mapping[Table, Future[list[Draft]]]


def run_loads(
    warehouse: Warehouse,
    loads: Sequence[Load],
    load_time: datetime,
    inputs: Tables | None = None,
    strict: bool = False,
    keep_going: bool = False,
    gate: PreCommitValidator | None = None,
    skip_idle: bool = False,
) -> dict[Table, Draft]:
    """Run loads with a shared load time and append a log row for each.

    Each load sees the output of the preceding loads. Commits follow the given order, so an
    aborted run has committed exactly a prefix of the list. Independent loads run concurrently.

    Args:
        warehouse: The warehouse containing the target tables.
        loads: The loads to run, at most one per target.
        load_time: The timestamp set on every inserted or updated row.
        inputs: Provides the tables that no earlier load in the run writes. Defaults to the
            warehouse.
        strict: Fail a load on an unparseable value instead of rejecting the row.
        keep_going: Continue with the next load after a failure instead of raising.
        gate: Pre-commit validator, called with each draft that inserts or updates rows, and
            its sources. Raises to fail the load.
        skip_idle: Skip a load whose target and stored sources are unchanged since its last run.
            Skipped loads are still logged. The loads must depend only on their sources.

    Returns:
        The committed drafts, keyed by target table. Failed loads are omitted.
    """
    snapshot = warehouse.snapshot()
    validators = [load.screen for load in loads if load.screen]
    inputs = snapshot if inputs is None else inputs
    context = _RunContext(
        snapshot, inputs, validators, load_time, strict, keep_going, gate, skip_idle
    )
    futures, committed = {}, {}
    with ThreadPoolExecutor(len(loads)) as pool:
        for load in loads:
            task = inheritable_thread_target(warehouse.spark)(context.draft)
            futures[load.target] = pool.submit(task, load, dict(futures))
        try:
            for load in loads:
                future = futures[load.target]
                # Downstream loads read completed drafts, so a commit failure always raises.
                suppress_error = keep_going and future.exception() is not None
                with failure_logged(
                    warehouse, load.name, load.target, load_time, not suppress_error
                ):
                    warehouse.commit(load.name, future.result(), load_time)
                    committed[load.target] = future.result()[0]
        finally:
            context.ended.set()
    return committed


def replace_tables(
    warehouse: Warehouse,
    proc_name: str,
    dfs_by_table: Mapping[Table, DataFrame],
    load_time: datetime,
) -> None:
    """Overwrite multiple tables in a single commit, logged under the first table."""
    writes = [
        partial(warehouse.draft_replacement, *item) for item in dfs_by_table.items()
    ]
    with failure_logged(warehouse, proc_name, next(iter(dfs_by_table)), load_time):
        warehouse.commit(
            proc_name, run_concurrently(warehouse.spark, *writes), load_time
        )


@dataclass
class _RunContext:
    """Configuration and state shared by all loads in a run."""

    warehouse: Warehouse
    inputs: Tables
    screens: list[RowValidator]
    load_time: datetime
    strict: bool
    keep_going: bool
    gate: PreCommitValidator | None
    skip_idle: bool
    ended: Event = field(default_factory=Event)
    _suspects: DataFrame | None = None
    _suspects_lock: Lock = field(default_factory=Lock)

    def draft(self, load: Load, upstream: _PendingWrites) -> list[Draft]:
        """Wait for the load's sources, then write its changes and rejected rows as drafts."""
        tables = {load.target: self.warehouse.for_update(load.target)}
        tables |= {table: self._source(table, upstream) for table in load.sources}
        noop_draft = self.warehouse.unchanged(load.target)
        digest = self._digest(load, noop_draft.before, upstream)
        if self.skip_idle and digest and digest == noop_draft.before.loaded_from:
            return [noop_draft]
        reject_writes = []
        if load.screen:
            staged_df = tables[STAGED_ROWS]
            if self.strict:
                load.screen.enforce(staged_df)
            tables[STAGED_ROWS] = load.screen.usable(staged_df)
            reject_writes.append(partial(self._set_aside, load, staged_df))
        changes = load.plan(tables, self.load_time)
        if self.ended.is_set():
            raise CancelledError
        write_target = partial(self.warehouse.draft, load.target, changes)
        draft, *reject_drafts = run_concurrently(
            self.warehouse.spark, write_target, *reject_writes
        )
        if self.gate and (draft.inserted or draft.updated):
            self.gate(self.warehouse, draft, tables)
        new_state = replace(
            draft.after, loaded_from=self._digest(load, draft.after, upstream)
        )
        return [replace(draft, after=new_state), *reject_drafts]

    def _digest(
        self, load: Load, target_state: TableState, upstream: _PendingWrites
    ) -> str | None:
        """Hash a load's target and source states; return None unless all sources are stored."""
        source_states = []
        for table in load.sources:
            if table in upstream and upstream[table].exception() is None:
                source_states.append(upstream[table].result()[0].after)
            elif table not in upstream and isinstance(self.inputs, Warehouse):
                physical_tables = STAGING_TABLES if table is STAGED_ROWS else [table]
                source_states += map(self.inputs.state, physical_tables)
            else:
                return None
        hash_input = repr((load.name, self.strict, target_state, source_states))
        return sha256(hash_input.encode()).hexdigest() if source_states else None

    def _set_aside(self, load: Load, staged_df: DataFrame) -> Draft:
        """Write a draft that overwrites the load's rejects table.

        Rejected rows retain all columns, so the run's validators share one full-width scan.
        """
        if len(self.screens) > 1:
            with self._suspects_lock:
                if self._suspects is None:
                    rejected_by_any = greatest(
                        *(validator.rejects() for validator in self.screens)
                    )
                    self._suspects = materialize(
                        filter_sparse_rows(staged_df, rejected_by_any)
                    )
            staged_df = self._suspects
        rejected_df = filter_sparse_rows(staged_df, load.screen.rejects())
        return self.warehouse.draft_replacement(load.rejects, rejected_df)

    def _source(self, table: Table, upstream: _PendingWrites) -> DataFrame:
        if table not in upstream:
            return self.inputs[table]
        if upstream[table].exception() is None:
            return self.warehouse.preview(upstream[table].result()[0])
        if not self.keep_going:
            raise CancelledError
        return self.warehouse[table]
