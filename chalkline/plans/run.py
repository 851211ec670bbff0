"""What a run of either generation does around its steps: reuse, publishing and resuming."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial, wraps
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, null_unless, explode_records, total
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import require_unique_keys
from chalkline.rules import Rules
from chalkline.sources.schemas import enforce_schema
from chalkline.sources.tables import Sources
from chalkline.storage.outputs import Output, OutputFolder
from chalkline.storage.scratch import settle
from chalkline.vocabulary import SCHOOL_KEY

log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *tasks: Callable) -> list:
    """Call `tasks` in threads, so that their Spark jobs share the cluster; return their results."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


class Run:
    """One pass over the sources under one rule set. Subclasses define the results as properties.

    Asking for a result computes just what it rests on. An output in `SETTLED` is written to a
    scratch table first; any other stays part of its reader's plan.
    """

    # An output is built by the property of its name, less this prefix.
    PREFIX = ""
    SOURCES: Sequence[str] = ()
    OUTPUTS: Sequence[Output] = ()
    # The outputs that several steps read, and the last one of each independent branch. Branches are
    # planned side by side, which takes less time than planning them as one query.
    SETTLED: Collection[str] = ()
    # Costly results, each with the rules that are known not to change it.
    UNAFFECTED_BY: Mapping[str, set[str]] = {}

    def __init__(self, sources: Sources, rules: Rules) -> None:
        self.sources = sources
        self.rules = rules
        self._settled = set(self.SETTLED)
        self._finished: dict[str, DataFrame] = {}
        self._results: dict[str, Future[DataFrame]] = {}
        self._lenders: dict[str, Run] = {}

    def sharing(self, *names: str) -> Self:
        """This run, told in advance that these outputs will have a further reader."""
        self._settled.update(names)
        return self

    def under(self, rules: Rules) -> Self:
        """The same run under other rules. The two share what the change leaves alone."""
        variant = type(self)(self.sources, rules)
        changed = self.rules.differences(rules)
        lent = [
            name for name, harmless in self.UNAFFECTED_BY.items() if changed <= harmless
        ]
        variant._lenders = dict.fromkeys(lent, self.sharing(*lent))
        return variant

    def prepare(self, *names: str) -> list[DataFrame]:
        """Compute several results at the same time."""
        return run_concurrently(
            self.sources.spark, *(partial(getattr, self, name) for name in names)
        )

    def publish(
        self, folder: OutputFolder, *outputs: Output, run_id: str = ""
    ) -> DataFrame:
        """Write `outputs` side by side. Return the last, which no other rests on, as read back."""
        *earlier, last = map(self._step_of, outputs)
        self._settled.discard(last)
        # Sorting reads its input twice, the first time for a sample.
        self.sharing(*earlier, *([last] if outputs[-1].sort_by else []))

        def write(output: Output) -> DataFrame:
            return folder.publish(output, getattr(self, self._step_of(output)), run_id)

        return run_concurrently(
            self.sources.spark, *(partial(write, each) for each in outputs)
        )[-1]

    def complete(self, folder: OutputFolder) -> DataFrame:
        """Check the sources, publish every output and count what was written.

        A run is identified by its source files and rules. Outputs that the same run has finished
        before are kept; anything half-written, or left by a different run, is written anew.
        """
        run_id, missing = self._check_sources(), []
        for output in self.OUTPUTS:
            if folder.is_finished(output, run_id):
                log.info("keeping finished output %s", output.name)
                self._finished[self._step_of(output)] = folder.table(output).read()
            else:
                missing.append(output)
        if missing:
            self.publish(folder, *missing, run_id=run_id)
        return _count_outputs(folder, self.OUTPUTS)

    def source_names(self) -> Sequence[str]:
        """The sources that a complete run reads."""
        return self.SOURCES

    def _step_of(self, output: Output) -> str:
        return output.name.removeprefix(self.PREFIX)

    def _check_sources(self) -> str:
        sources, names = self.sources, self.source_names()
        *_, files = run_concurrently(
            sources.spark,
            *(partial(sources.check, name) for name in names),
            lambda: require_unique_keys(
                sources["school_directory"], SCHOOL_KEY, "school_directory"
            ),
            partial(sources.fingerprint, names),
        )
        return hashlib.sha256(f"{files} {self.rules!r}".encode()).hexdigest()


def step(build: Callable[[Run], DataFrame]) -> property:
    """Declare a result of a `Run` that is built, or fails, once for all who ask for it."""
    name = build.__name__

    @wraps(build)
    def result(run: Run) -> DataFrame:
        if name in run._lenders:
            return getattr(run._lenders[name], name)
        attempt = Future()
        if run._results.setdefault(name, attempt) is attempt:
            try:
                attempt.set_result(build(run))
            except BaseException as failure:
                attempt.set_exception(failure)
        return run._results[name].result()

    return property(result)


def output_step(output: Output) -> Callable[[Callable], property]:
    """Declare a step whose result can be published as `output`, and is held to its schema."""

    def declare(build: Callable[[Run], DataFrame]) -> property:
        @wraps(build)
        def result(run: Run) -> DataFrame:
            if build.__name__ in run._finished:
                return run._finished[build.__name__]
            rows = enforce_schema(build(run), output.schema, output.name)
            return settle(rows) if build.__name__ in run._settled else rows

        return step(result)

    return declare


def _count_outputs(folder: OutputFolder, outputs: Sequence[Output]) -> DataFrame:
    written = union_by_name(
        project(folder.table(output).read(), *SCHOOL_KEY, position=str(i))
        for i, output in enumerate(outputs)
    )
    schools = aggregate(written, ["position", *SCHOOL_KEY], n_rows="count(*)")
    counts = explode_records(
        {
            "output_name": literal(output.name),
            "n_rows": f"coalesce({total(null_unless(f'position = {i}', 'n_rows'))}, 0)",
            "n_schools": f"count_if(position = {i})",
        }
        for i, output in enumerate(outputs)
    )
    return schools.selectExpr(counts)
