"""Plain-Python, one-run-at-a-time models of the order-dependent rules, used as test oracles."""

from __future__ import annotations



SUFFIX = {"Cleaning": "C", "Grading": "G", "Priming": "PR", "Pelleting": "PL",
          "Chemical Treatment": "T", "Packaging": "PK"}
OWN_FLAG = {"Pelleting": "is_pelleted", "Priming": "is_primed", "Chemical Treatment": "is_chemically_treated"}
COPIED = ["germination_percent", "purity_percent", "moisture_percent", "seed_vigor", "lab_test_date",
          "next_retest_date", "is_organic", "is_gspp"]
FLAGS = ["is_pelleted", "is_primed", "is_chemically_treated", "is_coated"]


def blank(v) -> bool:
    return v is None or v == ""


def allocate(runs: list[dict], existing: set[str]) -> dict[str, str]:
    """Run name -> created batch name, taking runs in seq order."""
    taken = set(existing)
    out = {}
    for r in sorted(runs, key=lambda r: r["seq"]):
        if r["docstatus"] == 2 or not blank(r["output_batch"]) or not r["auto_create_batch"]:
            continue
        base = f"{r['input_batch']}-{SUFFIX.get(r['operation_type'], 'P')}"
        name, n = base, 0
        while name in taken:
            n += 1
            name = f"{base}{n}"
        taken.add(name)
        out[r["name"]] = name
    return out


def inherit(runs: list[dict], batches: dict[str, dict], per_run: dict | None = None) -> dict[str, dict]:
    """Apply runs in seq order; returns the final state of every batch some run wrote.

    ``per_run``, when given, receives each run's (output batch, state after the run).
    """
    alloc = allocate(runs, set(batches))
    state = {k: dict(v) for k, v in batches.items()}

    def get(b):
        if b not in state:
            state[b] = {c: None for c in COPIED + ["treatment_name"]}
            state[b].update({"is_organic": False, "is_gspp": False, **{f: False for f in FLAGS}})
        s = state[b]
        for f in FLAGS:
            s[f] = bool(s[f])
        return s

    written = set()
    for r in sorted(runs, key=lambda r: r["seq"]):
        if r["docstatus"] == 2:
            continue
        out_b = r["output_batch"] if not blank(r["output_batch"]) else (alloc.get(r["name"]) if r["auto_create_batch"] else None)
        if out_b is None:
            continue
        inp = dict(get(r["input_batch"]))
        out = get(out_b)
        for c in COPIED:
            out[c] = inp[c]
        for f in FLAGS:
            out[f] = out[f] or inp[f] or OWN_FLAG.get(r["operation_type"]) == f
        if blank(out["treatment_name"]):
            out["treatment_name"] = inp["treatment_name"]
        written.add(out_b)
        if per_run is not None:
            per_run[r["name"]] = (out_b, dict(out))
    return {b: state[b] for b in written}


def submit(runs: list[dict], batches: dict[str, dict], residents: list[str], after: bool = False) -> dict[str, str]:
    """Status of each active run under the blocking policy, all runs working in one bin that holds ``residents``."""
    alloc = allocate(runs, set(batches))
    stored, posted, status = set(batches), [], {}

    def kinds(b: dict) -> tuple[bool, bool]:
        return bool(b.get("is_organic")), any(b.get(f) for f in FLAGS)

    for r in sorted(runs, key=lambda r: r["seq"]):
        if r["docstatus"] == 2:
            continue
        out = r["output_batch"] if not blank(r["output_batch"]) else alloc.get(r["name"])
        one = {**r, "output_batch": out, "auto_create_batch": False}
        left = inherit([*posted, *[one][:after]], batches)
        organic, treated = kinds(left.get(out) or batches.get(out) or {})
        met = [kinds(batches[b]) for b in residents if b != out]
        if r["input_batch"] not in stored:
            status[r["name"]] = "rejected"
        elif out and any(organic and t or treated and o for o, t in met):
            status[r["name"]] = "blocked"
        else:
            status[r["name"]] = "posted"
            posted.append(one)
            stored.add(out)
    return status
