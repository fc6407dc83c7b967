"""Batch attributes that processing runs pass from input to output batches.

Runs apply in submission order (``seq``), and each leaves a version of its
output batch. What a version depends on is known beforehand: the latest earlier
versions of the run's input batch and of its output batch. So nothing is
replayed run by run:

* copied values come from one earlier version, which has them from another:
  a chain, whose end is found by doubling the distance looked back with each
  step;
* a treatment flag holds if it holds in any version that a version depends on;
  marks travel along the same chains and along the versions of each batch;
* a treatment name comes from the output batch where that has one, else from
  the input batch: a chain again.

A chain of a thousand runs takes ten steps. A batch that very many runs read or
write is handled in parts of ``seq``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions.columns import flag, not_blank
from furrow.operators.running import running_values
from furrow.sources.snapshots import written_large as written

COPIED = ["germination_percent", "purity_percent", "moisture_percent", "seed_vigor", "lab_test_date",
          "next_retest_date", "is_organic", "is_gspp"]
TREATMENT_FLAGS = ["is_pelleted", "is_primed", "is_chemically_treated", "is_coated"]
STATE = [*COPIED, *TREATMENT_FLAGS, "treatment_name"]

# Treatment flag each operation sets on its output.
OPERATION_FLAG = {"Pelleting": "is_pelleted", "Priming": "is_primed", "Chemical Treatment": "is_chemically_treated"}

#: Runs of one part of ``seq``, in which the reads and writes of a batch are ordered together.
PART = 10_000
STATE_TYPE = ("struct<germination_percent: double, purity_percent: double, moisture_percent: double, seed_vigor: string, "
              "lab_test_date: date, next_retest_date: date, is_organic: boolean, is_gspp: boolean, is_pelleted: boolean, "
              "is_primed: boolean, is_chemically_treated: boolean, is_coated: boolean, treatment_name: string>")


def batch_state(batches: DataFrame) -> DataFrame:
    """(batch, state) with the attributes that runs pass on; missing treatment flags are false."""
    return batches.select(F.col("name").alias("batch"), F.struct(
        *COPIED, *[flag(c).alias(c) for c in TREATMENT_FLAGS], "treatment_name").cast(STATE_TYPE).alias("state"))


def _part() -> Column:
    return F.floor(F.col("seq") / PART)


def run_links(resolved: DataFrame, batches: DataFrame) -> DataFrame:
    """Runs with an output batch, and what each depends on.

    ``in_run`` and ``out_run`` are the ``seq`` of the runs that last wrote its
    input and output batch before it; where there is none, ``inp`` and ``out``
    hold the batch as stored. A batch that is not has no values, and its flags
    are false. ``idle`` is false.
    """
    runs = resolved.where(F.col("out_batch").isNotNull()).select(
        F.col("name").alias("run"), "seq", "operation_type", F.col("input_batch").alias("in_batch"), "out_batch")
    # A run reads both batches before it writes.
    events = runs.select("seq", F.inline(F.array(*[
        F.struct(F.lit(i).alias("event"), F.col(batch).alias("batch"), F.when(F.lit(i == 2), F.col("seq")).alias("writer"))
        for i, batch in enumerate(("in_batch", "out_batch", "out_batch"))]))).withColumn("part", _part())
    seen = running_values(events, ["batch"], "part", ["seq", "event"], latest=("writer",)).groupBy("seq").agg(
        *[F.max(F.when(F.col("event") == i, F.col("writer_so_far"))).alias(c) for i, c in enumerate(("in_run", "out_run"))])
    stored = batch_state(batches).hint("merge")
    unknown = F.from_json(F.lit('{"is_organic": false, "is_gspp": false}'), STATE_TYPE)
    links = runs.join(seen, "seq")
    for side, state in (("in", "inp"), ("out", "out")):
        links = links.join(stored.select(F.col("batch").alias(f"{side}_batch"), F.col("state").alias(state)), f"{side}_batch", "left").withColumn(
            state, F.when(F.col(f"{side}_run").isNull(), F.coalesce(state, unknown)))
    return written(links.withColumn("idle", F.lit(False)), "run-links")


def along_chains(runs: DataFrame, marks: list[str]) -> DataFrame:
    """Follow each run's links to the run where its chain begins.

    ``runs`` has (seq, to, marks), ``to`` being the run one link back. Returns
    (seq, end, marks): the first run of the chain, itself without links, and
    the marks (1, else NULL) of all runs on it. Each round doubles the links
    looked back.
    """
    chains = runs.withColumn("end", F.col("seq"))
    while True:
        far = chains.select(F.col("seq").alias("to"), F.col("to").alias("_to"), F.col("end").alias("_end"), *[F.col(c).alias(f"_{c}") for c in marks])
        chains = written(chains.join(far, "to", "left").select(
            "seq", F.col("_to").alias("to"), F.coalesce("_end", "end").alias("end"), *[F.coalesce(c, f"_{c}").alias(c) for c in marks]), "run-chains")
        if chains.where(F.col("to").isNotNull()).isEmpty():
            return chains.drop("to")


def spread_marks(runs: DataFrame, marks: list[str]) -> DataFrame:
    """Pass marks on to every run that depends on a marked one, along the chains of ``to`` and the versions of each batch.

    ``runs`` has (seq, to, out_batch, marks); returns (seq, end, marks) as
    ``along_chains`` does. A further round follows only if a run still lacks a
    mark of the one before it.
    """
    links = runs.select("seq", "to", "out_batch")
    while True:
        found = along_chains(runs.drop("out_batch"), marks).join(links, "seq").withColumn("part", _part()).hint("merge")
        runs = written(running_values(found, ["out_batch"], "part", ["seq"], latest=tuple(marks)).select(
            "seq", "to", "out_batch", "end", *[F.col(f"{c}_so_far").alias(c) for c in marks]), "run-marks")
        before = runs.select(F.col("seq").alias("to"), *[F.col(c).alias(f"_{c}") for c in marks])
        missing = reduce(Column.__or__, [F.col(f"_{c}").isNotNull() & F.col(c).isNull() for c in marks])
        if runs.join(before, "to").where(missing).isEmpty():
            return runs.drop("to", "out_batch")
        runs = runs.drop("end")


def inherited_states(links: DataFrame) -> DataFrame:
    """(seq, state): the output batch as each run leaves it; an ``idle`` run leaves it as it was."""
    def mark(condition: Column) -> Column:
        return F.when(condition, 1)

    busy, first_in, first_out = ~F.col("idle"), F.col("in_run").isNull(), F.col("out_run").isNull()
    own = {fl: F.col("operation_type").eqNullSafe(operation) for operation, fl in OPERATION_FLAG.items()}
    marks = spread_marks(links.select(
        "seq", F.when(busy, F.col("in_run")).otherwise(F.col("out_run")).alias("to"), "out_batch",
        *[mark(busy & (own.get(c, F.lit(False)) | first_in & flag(f"inp.{c}")) | first_out & flag(f"out.{c}")).alias(c) for c in TREATMENT_FLAGS],
        mark(busy & first_in & not_blank("inp.treatment_name") | first_out & not_blank("out.treatment_name")).alias("named")),
        [*TREATMENT_FLAGS, "named"])

    # A treatment name stays with its batch; a batch without one takes that of the input.
    before = marks.select(F.col("seq").alias("out_run"), F.col("named").alias("was_named"))
    own_name = F.col("idle") | F.when(first_out, not_blank("out.treatment_name")).otherwise(F.col("was_named").isNotNull())
    sources = written(links.join(before, "out_run", "left").select(
        "seq", F.when(own_name, F.col("out_run")).otherwise(F.col("in_run")).alias("to"),
        F.when(own_name, F.col("out.treatment_name")).otherwise(F.col("inp.treatment_name")).alias("treatment_name")), "name-sources")
    names = along_chains(sources.select("seq", "to"), []).join(
        sources.select(F.col("seq").alias("end"), "treatment_name"), "end").select("seq", "treatment_name").hint("merge")
    copied = links.select(F.col("seq").alias("end"), F.when(busy, F.col("inp")).otherwise(F.col("out")).alias("copied"))
    return marks.join(copied, "end").join(names, "seq").select("seq", F.struct(
        *[F.col(f"copied.{c}").alias(c) for c in COPIED], *[F.col(c).isNotNull().alias(c) for c in TREATMENT_FLAGS],
        "treatment_name").cast(STATE_TYPE).alias("state"))


def states_before(links: DataFrame, states: DataFrame) -> DataFrame:
    """``links`` with ``inp`` and ``out`` as each run finds them, given the (seq, state) that runs leave."""
    for side, state in (("in_run", "inp"), ("out_run", "out")):
        left = states.select(F.col("seq").alias(side), F.col("state").alias("_left")).hint("merge")
        links = links.join(left, side, "left").withColumn(state, F.coalesce("_left", state)).drop("_left")
    return links


def applied(operation: Column, inp: Column, out: Column) -> Column:
    """State of an output batch after one run."""
    flags = [(flag(out[c]) | flag(inp[c]) | F.lit(c).eqNullSafe(F.create_map(*[
        F.lit(x) for pair in OPERATION_FLAG.items() for x in pair])[operation])).alias(c) for c in TREATMENT_FLAGS]
    name = F.when(not_blank(out["treatment_name"]), out["treatment_name"]).otherwise(inp["treatment_name"])
    return F.struct(*[inp[c].alias(c) for c in COPIED], *flags, name.alias("treatment_name")).cast(STATE_TYPE)


def settle_runs(resolved: DataFrame, batches: DataFrame, conflicts: Callable[[DataFrame], DataFrame], block: bool,
                after: bool = False) -> tuple[DataFrame, DataFrame]:
    """Decide which runs are stopped, each by what the posted runs before it left.

    A run is rejected if its input batch is neither stored nor made by an
    earlier posted run. ``conflicts`` maps (run, state), the output batch as
    each run finds it (or would leave it, with ``after``), to the conflicting
    runs with their number of ``conflicts``; with ``block`` these are stopped
    too. A stopped run writes nothing, so what depends on it is looked at
    again, and nothing else: rounds go on until no run changes.

    Returns (run, seq, conflicts, rejected, stopped) for all runs, and the
    versions of batches that posted runs leave: (run, seq, out_batch, state).
    """
    links = run_links(resolved, batches)
    stored = batches.select(F.col("name").alias("input_batch")).hint("merge")
    needy = written(resolved.select("seq", "input_batch").join(stored, "input_batch", "left_anti"), "needy-runs")
    makers = written(links.select("seq", F.col("out_batch").alias("input_batch")).join(needy, "input_batch", "left_semi"), "makers")

    def check(due: DataFrame, states: DataFrame) -> DataFrame:
        found = states_before(due, states)
        state = applied(F.col("operation_type"), F.col("inp"), F.col("out")) if after else F.col("out")
        return conflicts(found.select("run", state.alias("state"))).join(links.select("run", "seq"), "run").select("seq", "conflicts")

    states = written(inherited_states(links), "run-states")
    met = written(check(links, states), "run-conflicts")
    idle = met.select("seq").limit(0)
    while True:
        first = makers.join(idle, "seq", "left_anti").groupBy("input_batch").agg(F.min("seq").alias("made"))
        rejected = needy.join(first, "input_batch", "left").where(F.col("made").isNull() | (F.col("made") >= F.col("seq"))).select("seq")
        stopped = written((rejected.unionByName(met.select("seq")) if block else rejected).distinct(), "stopped-runs")
        changed = written(stopped.join(idle, "seq", "left_anti").unionByName(idle.join(stopped, "seq", "left_anti")), "changed-runs")
        idle = stopped
        if changed.isEmpty():
            break
        marked = links.select("seq", F.col("in_run").alias("to"), "out_batch").join(changed.withColumn("hit", F.lit(1)), "seq", "left")
        affected = written(spread_marks(marked, ["hit"]).where("hit = 1").select("seq"), "affected-runs")
        due = links.join(affected, "seq", "left_semi")
        # Runs outside keep what they left; the affected ones start from there.
        border = states_before(due, states.join(affected, "seq", "left_anti"))
        for side in ("in_run", "out_run"):
            inside = affected.select(F.col("seq").alias(side), F.lit(True).alias("_inside"))
            border = border.join(inside, side, "left").withColumn(side, F.when(F.col("_inside"), F.col(side))).drop("_inside")
        border = border.drop("idle").join(idle.withColumn("idle", F.lit(True)), "seq", "left").withColumn("idle", flag("idle"))
        states = written(states.join(affected, "seq", "left_anti").unionByName(inherited_states(written(border, "run-links"))), "run-states")
        met = written(met.join(affected, "seq", "left_anti").unionByName(check(due, states)), "run-conflicts")
    hit = F.lit(True)
    verdicts = (resolved.select(F.col("name").alias("run"), "seq").join(met, "seq", "left")
                .join(rejected.withColumn("rejected", hit).hint("merge"), "seq", "left").join(idle.withColumn("stopped", hit), "seq", "left"))
    versions = links.join(idle, "seq", "left_anti").join(states, "seq").select("run", "seq", "out_batch", "state")
    return verdicts.select("run", "seq", "conflicts", flag("rejected").alias("rejected"), flag("stopped").alias("stopped")), versions


def inherit_versions(resolved: DataFrame, batches: DataFrame) -> DataFrame:
    """(run, seq, out_batch, state): every run's version of its output batch."""
    links = run_links(resolved, batches)
    return links.select("run", "seq", "out_batch").join(inherited_states(links), "seq").select("run", "seq", "out_batch", "state")


def final_batch_states(versions: DataFrame) -> DataFrame:
    """Per written batch, the state left by its last writer."""
    last = versions.groupBy("out_batch").agg(F.max_by("state", "seq").alias("state"))
    columns = [*COPIED, "is_pelleted", "is_primed", "is_chemically_treated", "is_coated", "treatment_name"]
    return last.select(F.col("out_batch").alias("batch"), *[F.col(f"state.{c}").alias(c) for c in columns])
