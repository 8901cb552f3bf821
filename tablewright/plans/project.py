"""Build a set of nodes in dependency order."""

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewright.errors import ConfigError
from tablewright.operators.hooks import Hooks, Run
from tablewright.plans.nodes import (
    Context,
    DataTest,
    Ephemeral,
    Node,
    Outcome,
    QueryNode,
)
from tablewright.session import report_frame
from tablewright.sqltext import Names, name_list
from tablewright.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """The outcomes of one build, keyed by node name."""

    warehouse: Warehouse
    outcomes: Mapping[str, Outcome]

    @property
    def succeeded(self) -> bool:
        """Whether every node was built and no test failed."""
        return not any(outcome.blocks_dependents for outcome in self.outcomes.values())

    def raise_errors(self) -> "BuildReport":
        """Re-raise the first node error, if any. Failed tests do not count as errors."""
        for outcome in self.outcomes.values():
            if outcome.error:
                raise outcome.error
        return self

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with one row per node: ``node``, ``status`` and ``row_count``."""
        rows = (
            (name, result.status, result.row_count)
            for name, result in self.outcomes.items()
        )
        schema = "node string, status string, row_count bigint"
        return report_frame(self.warehouse.spark, rows, schema)


class Project:
    """A DAG of nodes that are built together.

    ``inputs`` maps the name of each external relation that the project reads to SQL for a
    ``FROM`` clause. ``hooks`` run at the start and the end of a build.
    """

    def __init__(
        self,
        nodes: Iterable[Node],
        inputs: Mapping[str, str] | None = None,
        hooks: Hooks = Hooks(),
    ):
        nodes = list(nodes)
        self.nodes = {node.name: node for node in nodes}
        self.inputs = dict(inputs or {})
        self.hooks = hooks
        known_names = {*self.nodes, *self.inputs}
        if len({name.lower() for name in known_names}) < len(nodes) + len(self.inputs):
            raise ConfigError("the nodes and inputs of a project need distinct names")
        for node in nodes:
            if unknown_names := set(node.parents()) - known_names:
                raise ConfigError(
                    f"{node.name} reads unknown {', '.join(sorted(unknown_names))}"
                )

        parents = {name: set() for name in self.inputs} | {
            n.name: set(n.parents()) for n in nodes
        }
        self._ancestors: dict[str, set[str]] = {}
        try:
            for name in TopologicalSorter(parents).static_order():
                transitive_deps = (self._ancestors[parent] for parent in parents[name])
                self._ancestors[name] = parents[name].union(*transitive_deps)
        except CycleError as error:
            raise ConfigError(
                f"nodes read each other: {' -> '.join(error.args[1])}"
            ) from error

        # A non-test node also depends on each test whose parents are all upstream of that node.
        self._tests = {
            n.name: parents[n.name] for n in nodes if isinstance(n, DataTest)
        }
        self._waits_for = {
            name: (
                upstream
                if name in self._tests
                else upstream | self._tests_within(upstream)
            )
            for name, upstream in self._ancestors.items()
        }

    def build(
        self,
        warehouse: Warehouse,
        *,
        select: Names = (),
        full_refresh: bool = False,
        threads: int = 4,
        count_rows: bool = False,
    ) -> BuildReport:
        """Build the project, skipping nodes downstream of an error or a failed test.

        Every node commits atomically, so an interrupted build can be resumed by rerunning it.

        Args:
            select: build only these nodes and their tests. ``+name`` adds a node's ancestors,
                and ``name+`` adds its descendants.
            full_refresh: rebuild incremental models and sources from scratch.
            threads: the maximum number of independent nodes to run concurrently.
            count_rows: report each relation's row count, which evaluates views.
        """
        context = Context(Run(warehouse), self.nodes, self.inputs, full_refresh)
        return self._build(context, self._selected(select), threads, count_rows)

    def dry_run(self, spark: SparkSession, threads: int = 4) -> BuildReport:
        """Validate queries and contracts by building every model empty in a new warehouse."""
        run = Run(Warehouse.fresh(spark, "dry_run"))
        context = Context(run, self.nodes, self.inputs, empty=True)
        return self._build(context, set(self.nodes), threads, count_rows=False)

    def preview(self, warehouse: Warehouse, name: str, limit: int = 5) -> DataFrame:
        """Return the first rows of a node's query over its stored parents, without building."""
        node = self.nodes.get(name)
        if not isinstance(node, QueryNode):
            raise ConfigError(f"the project has no model {name}")
        return node.rows(Context(Run(warehouse), self.nodes, self.inputs)).limit(limit)

    def _tests_within(self, names: set[str]) -> set[str]:
        return {
            test
            for test, parents in self._tests.items()
            if parents and parents <= names
        }

    def _selected(self, select: Names) -> set[str]:
        names = set()
        for selector in name_list(select):
            name = selector.strip("+")
            if name not in self.nodes:
                raise ConfigError(f"the project has no node {name}")
            names.add(name)
            if selector.startswith("+"):
                names |= self._ancestors[name]
            if selector.endswith("+"):
                names |= {
                    node
                    for node, ancestors in self._ancestors.items()
                    if name in ancestors
                }
        return self.nodes.keys() & (
            names | self._tests_within(names) if names else self.nodes
        )

    def _build(
        self, context: Context, names: set[str], threads: int, count_rows: bool
    ) -> BuildReport:
        dependencies = {
            name: self._waits_for[name] & names for name in self.nodes if name in names
        }
        outcomes: dict[str, Outcome] = {}

        def run_node(name: str) -> Outcome:
            if any(
                outcomes[upstream].blocks_dependents for upstream in dependencies[name]
            ):
                return Outcome("skipped")
            try:
                return _build_node(self.nodes[name], context, count_rows)
            except Exception as error:
                log.error("%s failed: %s", name, error)
                return Outcome("error", error=error)

        sorter = TopologicalSorter(dependencies)
        sorter.prepare()
        with_job_group = inheritable_thread_target(context.warehouse.spark)
        with self.hooks.around(context.run_of()), ThreadPoolExecutor(threads) as pool:
            futures = {}
            while sorter.is_active():
                futures |= {
                    pool.submit(with_job_group(run_node), n): n
                    for n in sorter.get_ready()
                }
                for future in wait(futures, return_when=FIRST_COMPLETED).done:
                    name = futures.pop(future)
                    outcomes[name] = future.result()
                    sorter.done(name)
        reported = {
            n: o
            for n, o in outcomes.items()
            if not isinstance(self.nodes[n], Ephemeral)
        }
        return BuildReport(context.warehouse, reported)


def _build_node(node: Node, context: Context, count_rows: bool) -> Outcome:
    context.warehouse.spark.sparkContext.setJobDescription(f"build {node.name}")
    with node.hooks.around(context.run_of(node.name)):
        outcome = node.build(context)
    if outcome is None:
        should_count = count_rows and not isinstance(node, Ephemeral)
        outcome = Outcome(
            "success", context.rows(node.name).count() if should_count else None
        )
    log.info("%s: %s", node.name, outcome.status)
    return outcome
