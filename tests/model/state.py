"""Reference model for change detection on sightings, stored state, and failure handling."""

import re
from collections import Counter
from functools import cache

from tests.model.data import (
    Row,
    group_by,
    integer,
    detect_change,
    lower,
    filter_changed,
    format_nullable,
)
from tests.model.stories import readable


def is_seen_in_mode(row, mode):
    return row.kind == "seen" and lower(row.compare_mode) == mode


def gate_with_reset(data, with_resets=True):
    results, stored_values, was_reset = [], {}, {}
    for row in data.sightings:
        if row.kind == "reset" and with_resets:
            stored_values[row.gate_key], was_reset[row.gate_key] = "", True
        elif is_seen_in_mode(row, "content") and row.seen_value is not None:
            status, old_value = detect_change(
                stored_values, row.gate_key, row.seen_value
            )
            after_reset = was_reset.pop(row.gate_key, False)
            results.append(
                row.plus(status=status, old_value=old_value, after_reset=after_reset)
            )
    return results


def content_gate(data):
    return gate_with_reset(data, with_resets=False)


def sequence_gate(data):
    results, watermarks = [], {}
    for row in data.sightings:
        if is_seen_in_mode(row, "int"):
            sequence_no = integer(row.seen_value)
            watermark = watermarks.get(row.gate_key)
            status = "error" if sequence_no is None else "same"
            if sequence_no is not None and (
                watermark is None or sequence_no > watermark
            ):
                status, _ = detect_change(watermarks, row.gate_key, sequence_no)
            results.append(
                row.plus(
                    sequence_no=sequence_no, old_sequence_no=watermark, status=status
                )
            )
    return results


def gate_by_mode(data):
    statuses = {
        row.sighting_id: row.status for row in content_gate(data) + sequence_gate(data)
    }
    rows, initialized_keys = [], set()
    for row in data.sightings:
        if row.kind == "seen":
            mode = next(
                (mode for mode in ("content", "int") if is_seen_in_mode(row, mode)),
                "unknown",
            )
            if (
                mode == "unknown"
                and row.seen_value is not None
                and row.gate_key not in initialized_keys
            ):
                initialized_keys.add(row.gate_key)
                statuses[row.sighting_id] = "new"
            rows.append(
                row.plus(gate_mode=mode, status=statuses.get(row.sighting_id, "error"))
            )
    return [
        group[0].plus(
            passed_count=len(filter_changed(group)),
            same_count=sum(row.status == "same" for row in group),
            error_count=sum(row.status == "error" for row in group),
            stored_value=(
                filter_changed(group)[-1].seen_value if filter_changed(group) else None
            ),
        )
        for group in group_by(rows, "gate_key", "gate_mode").values()
    ]


@cache
def state_merge(data):
    latest_writes = {}
    for write in data.state_writes:
        if write.op == "del":
            latest_writes.pop((write.state_key, write.field_name), None)
        elif write.op == "set" and write.field_value is not None:
            latest_writes[write.state_key, write.field_name] = write
    return [
        write.plus(key_space=write.state_key.split(":")[0])
        for write in latest_writes.values()
    ]


@cache
def fields_by_state_key(data):
    rows_by_key = group_by(state_merge(data), "state_key")
    return {
        k: {row.field_name: row.field_value for row in rows}
        for k, rows in rows_by_key.items()
    }


def field(state, state_key, name):
    return state.get(state_key, {}).get(name)


def delivery_entries(data, *kinds):
    """Return the `delivered:` state entries of the given kinds (record, category or image)."""
    entries = []
    for state_key, fields in fields_by_state_key(data).items():
        if state_key.startswith("delivered:"):
            parent_key, kind, *_ = [
                *re.split(":(category|image):", state_key),
                "record",
            ]
            entries.append(
                Row(state_key=state_key, parent=parent_key, kind=kind, fields=fields)
            )
    return [entry for entry in entries if entry.kind in kinds]


def delivered_records(data):
    children = group_by(delivery_entries(data, "category", "image"), "parent", "kind")

    def get_child_ids(record, kind):
        return sorted(
            c.fields["id"] for c in children[record.state_key, kind] if "id" in c.fields
        )

    return [
        Row(
            delivered_key=record.state_key,
            post_id=record.fields.get("id"),
            post_location=record.fields.get("location"),
            title=record.fields.get("title"),
            content_md5=record.fields.get("md5"),
            sequence_no=integer(record.fields.get("sequence")),
            category_ids=get_child_ids(record, "category"),
            image_ids=get_child_ids(record, "image"),
        )
        for record in delivery_entries(data, "record")
    ]


def duplicate_report(data):
    lines = [
        Row(
            state_key=row.delivered_key,
            site_name="".join(row.delivered_key.split(":")[2:3]),
            line=f"{format_nullable(row.post_id)}, pubkey: {row.delivered_key} title:{format_nullable(row.title)}",
        )
        for row in delivered_records(data)
    ]
    report = []
    for site_rows in group_by(
        sorted(lines, key=lambda r: (r.line, r.state_key)), "site_name"
    ).values():
        for index, row in enumerate(site_rows):
            flagged = (
                index > 0
                and row.line[:5].lower() == site_rows[index - 1].line[:5].lower()
            )
            report.append(row.plus(line_no=index + 1, flagged=flagged))
    return report


def state_audit(data):
    records = {row.state_key: row.fields for row in delivery_entries(data, "record")}
    location_counts = Counter(
        fields["location"] for fields in records.values() if "location" in fields
    )
    findings = [
        (k, "awaiting_retry")
        for k, fields in fields_by_state_key(data).items()
        if fields.get("md5") == ""
    ]
    findings += [
        (k, "no_post_id") for k, fields in records.items() if not fields.get("id")
    ]
    findings += [
        (k, "shared_location")
        for k, fields in records.items()
        if location_counts[fields.get("location")] > 1
    ]
    for child in delivery_entries(data, "category", "image"):
        post_ids = {child.fields.get("postid"), field(records, child.parent, "id")}
        if child.parent not in records:
            findings.append((child.state_key, "orphan_child"))
        if child.kind == "image" and len(post_ids - {None}) == 2:
            findings.append((child.state_key, "post_id_mismatch"))
    return [
        Row(state_key=state_key, finding=finding) for state_key, finding in findings
    ]


def stored_state_check(data):
    results = []
    for story in readable(data):
        fields = fields_by_state_key(data).get(story.content_key, {})
        fields = fields if "md5" in fields else {}
        status, old_md5 = detect_change(dict(fields), "md5", story.story_md5)
        stored_columns = {
            "stored_title": fields.get("title"),
            "stored_view_uri": fields.get("viewuri"),
        }
        results.append(story.plus(status=status, old_md5=old_md5, **stored_columns))
    return results


def failure_recovery(data):
    old_state = {
        (row.state_key, row.field_name): row.field_value for row in state_merge(data)
    }
    new_state = dict(old_state)
    for failure in data.failures:
        reset_keys = []
        if failure.stage in ("feed_reader", "single_phase", "multi_phase"):
            reset_keys = [failure.feed_key]
        elif failure.stage in ("story_reader", "subscriber"):
            reset_keys = [failure.feed_key, failure.content_key]
        elif failure.stage == "delivery":
            reset_keys = [failure.feed_key, failure.content_key, failure.delivered_key]
            reset_keys = [key for key in reset_keys if (key, "md5") in new_state]
            new_state.pop((failure.content_key, failure.sub_key), None)
        new_state.update({(key, "md5"): "" for key in reset_keys if key is not None})
    return [
        Row(
            state_key=key[0],
            field_name=key[1],
            old_value=old_state.get(key),
            new_value=new_state.get(key),
        )
        for key in old_state | new_state
        if old_state.get(key) != new_state.get(key)
    ]


def error_log(data):
    entries = []
    for row in data.failures:
        sections = {
            "Tuple": row.tuple_text,
            "Message": row.note_text,
            "Exception": row.exception_text,
        }
        message = " ".join(
            f"{label}({text});" if text else "" for label, text in sections.items()
        )
        host = "unknown" if row.host_name is None else row.host_name
        entries.append(
            row.plus(
                error_key=f"errors:{host}:{row.failed_at:%a %b %d %H-%M-%S UTC %Y}",
                log_date=row.failed_at.date(),
                log_text="Error: " + message.replace(");", ");\r\n"),
            )
        )
    return entries


def failure_counts(data):
    bucketed_failures = [
        row.plus(hour_start=row.failed_at.replace(minute=0, second=0, microsecond=0))
        for row in data.failures
    ]
    return [
        group[0].plus(
            failure_count=len(group),
            feed_count=len({row.feed_key for row in group} - {None}),
            last_failed_at=max(row.failed_at for row in group),
        )
        for group in group_by(bucketed_failures, "hour_start", "stage").values()
    ]
