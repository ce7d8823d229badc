"""Pure-Python reference implementation of tool-call linking, processing one conversation at a time."""

from collections import defaultdict

LINK_PROBLEMS = (
    "duplicate_id",
    "missing_result",
    "orphan_result",
    "unknown_dependency",
    "cyclic_dependency",
)


def group_transcripts(entries) -> dict:
    """Group linked entries by conversation as (step, kind, call_id, link problems) tuples."""
    transcripts = defaultdict(list)
    for row in sorted(entries, key=lambda row: row.step):
        transcripts[row.conv_id].append(
            (row.step, row.kind, row.call_id, set(row.problems) & set(LINK_PROBLEMS))
        )
    return transcripts


def reference_transcripts(messages) -> dict:
    """Build the expected ``group_transcripts`` output from raw messages.

    Messages are (conv_id, turn, role, text, tool_calls, tool_call_id) tuples. Ties on turn keep their input order.
    """
    entries_by_conv = defaultdict(list)
    for conv_id, _, _, text, calls, tool_call_id in sorted(
        messages, key=lambda message: message[1]
    ):
        if tool_call_id or text or not calls:
            entries_by_conv[conv_id].append(
                ("result" if tool_call_id else "message", tool_call_id, [])
            )
        entries_by_conv[conv_id] += [
            ("call", call_id, deps or []) for call_id, _, _, deps in calls or ()
        ]
    return {
        conv_id: _build_transcript(entries)
        for conv_id, entries in entries_by_conv.items()
    }


def _build_transcript(entries: list[tuple]) -> list[tuple]:
    first_pos = {}
    for pos, (kind, call_id, _) in enumerate(entries):
        first_pos.setdefault((kind, call_id), pos)
    call_pos = {
        call_id: pos for (kind, call_id), pos in first_pos.items() if kind == "call"
    }
    deps = {
        call_id: set(entries[pos][2]) & call_pos.keys()
        for call_id, pos in call_pos.items()
    }

    # Topological sort: a call keeps its position or moves to just after its last dependency, whichever is later.
    schedule = {}
    while ready := [
        call_id
        for call_id in call_pos.keys() - schedule.keys()
        if deps[call_id] <= schedule.keys()
    ]:
        for call_id in ready:
            lower_bounds = [
                (schedule[dep_id][0], schedule[dep_id][1] + 1)
                for dep_id in deps[call_id]
            ]
            schedule[call_id] = max([(call_pos[call_id], 0), *lower_bounds])

    annotated = []
    for pos, (kind, call_id, declared_deps) in enumerate(entries):
        is_first = first_pos[kind, call_id] == pos
        is_call = kind == "call"
        problem_flags = (
            kind != "message" and not is_first,
            is_call and ("result", call_id) not in first_pos,
            kind == "result" and call_id not in call_pos,
            is_call and is_first and not set(declared_deps) <= call_pos.keys(),
            is_call and is_first and call_id not in schedule,
        )
        sort_key = (pos, 0)
        if is_first and call_id in call_pos:
            sort_key = (
                *schedule.get(call_id, (call_pos[call_id], 0)),
                call_pos[call_id],
                not is_call,
            )
        annotated.append(
            (
                sort_key,
                kind,
                call_id,
                {name for name, flag in zip(LINK_PROBLEMS, problem_flags) if flag},
            )
        )
    return [(step, *entry[1:]) for step, entry in enumerate(sorted(annotated), start=1)]
