"""Reference model for site requests, reply handling and post reconciliation."""

from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import groupby

from tests.model.data import (
    BACKSLASH,
    Row,
    escape_entities,
    group_by,
    slugify,
    parse_json_record,
    to_json_text,
    build_key,
    lower,
    get_json_member,
)
from tests.model.state import (
    delivered_records,
    delivery_entries,
    field,
    state_merge,
    fields_by_state_key,
)


def is_success(reply):
    return (
        reply is not None
        and reply.http_code is not None
        and 200 <= reply.http_code <= 299
    )


def resolve_outcome(kind, first, retry):
    """Return a request's outcome and the reply that determined it."""
    final_reply = first if is_success(first) else retry or first
    if is_success(final_reply):
        return ("ok" if final_reply is first else "retried"), final_reply
    return ("fatal" if retry or (first and kind == "media") else "pending"), final_reply


def classify_error(body):
    """Classify an error reply body by format and extract the failure reason."""
    body_class = (
        "none" if body is None else {"[": "json", "<": "html"}.get(body[:1], "raw")
    )
    if body_class == "json":
        body = get_json_member(body.replace("[", "").replace("]", ""), "message")
    return Row(body_class=body_class, reason=body)


@cache
def reply_outcomes(data):
    replies = {(reply.request_id, reply.attempt): reply for reply in data.site_replies}
    subscribers = {row.sub_key: row for row in data.subscribers}
    outcomes = []
    for request in data.site_requests:
        first, retry = (
            replies.get((request.request_id, attempt)) for attempt in (1, 2)
        )
        outcome, final_reply = resolve_outcome(request.kind, first, retry)
        subscriber = subscribers.get(request.sub_key, {})
        outcomes.append(
            request.plus(
                outcome=outcome,
                is_accepted=is_success(final_reply),
                first_reply=first,
                deciding_reply=final_reply,
                attempt=final_reply and final_reply.attempt,
                http_code=final_reply and final_reply.http_code,
                reply_id=(
                    get_json_member(final_reply.reply_body, "id")
                    if is_success(final_reply)
                    else None
                ),
                reply_location=(
                    final_reply.reply_location if is_success(final_reply) else None
                ),
                site_name=subscriber.get("site_name"),
                userid=subscriber.get("userid"),
            )
        )
    return outcomes


def group_by_site(data):
    outcomes = reply_outcomes(data)
    rows = [
        row.plus(site_name="unknown") if row.site_name is None else row
        for row in outcomes
    ]
    return group_by(rows, "site_name")


def accepted(data, *kinds):
    return [
        row
        for row in reply_outcomes(data)
        if row.kind in kinds and row.reply_id is not None
    ]


def reply_error_text(data):
    return [
        row.plus(**classify_error(row.reply_body))
        for row in data.site_replies
        if not is_success(row)
    ]


def refusal_log(data):
    return [
        row.plus(
            refused_at=failed_at,
            log_date=failed_at.date(),
            **classify_error(row.deciding_reply.reply_body),
        )
        for row in reply_outcomes(data)
        if row.outcome == "fatal" and (failed_at := row.deciding_reply.replied_at)
    ]


def retry_schedule(data):
    completed = [row for row in reply_outcomes(data) if row.outcome != "pending"]
    paused_sites = {
        site
        for site, rows in group_by(completed, "site_name").items()
        if site is not None and [row.outcome for row in rows[-3:]] == ["fatal"] * 3
    }
    now = max(reply.replied_at for reply in data.site_replies)
    probed_sites = set()
    scheduled = []
    tasks = group_by(
        reply_outcomes(data), "delivered_key", "kind", "endpoint", "pos"
    ).values()
    for rows in sorted(tasks, key=lambda rows: rows[-1].request_id):
        latest = rows[-1]
        failures = sum(row.outcome == "fatal" for row in rows)
        if latest.outcome != "fatal" or any(
            r.kind == "post" and r.is_accepted for r in rows
        ):
            continue
        due_at = latest.deciding_reply.replied_at + timedelta(
            hours=min(2 ** (failures - 1), 24)
        )
        if due_at > now or latest.site_name not in paused_sites:
            action = "wait" if due_at > now else "send"
        else:
            action = "held" if latest.site_name in probed_sites else "probe"
            probed_sites.add(latest.site_name)
        scheduled.append(latest.plus(refusals=failures, due_at=due_at, action=action))
    return scheduled


def payload_text_clean(data):
    cleaned = []
    for request in data.site_requests:
        caption = get_json_member(request.payload, "caption")
        text = (
            get_json_member(request.payload, "content") if caption is None else caption
        )
        if text is not None:
            ascii_text = escape_entities(text).replace(BACKSLASH + "u003c", "<")
            ascii_text = ascii_text.replace(BACKSLASH + "u003e", ">")
            escaped = text.replace(BACKSLASH * 2, BACKSLASH).replace(
                BACKSLASH, BACKSLASH * 2
            )
            escaped = escaped.replace(BACKSLASH + '"', '"').replace(
                '"', BACKSLASH + '"'
            )
            cleaned.append(request.plus(ascii_text=ascii_text, quoted_text=escaped))
    return cleaned


def delivery_record(data):
    fields = {
        (row.state_key, row.field_name): (row.field_value, None)
        for row in state_merge(data)
    }
    return recorded(fields, accepted(data, "post", "post_update"))


def incremental_record(data):
    return recorded({}, accepted(data, "post", "post_update", "media"))


def recorded(fields, requests):
    for row in requests:
        state_key = row.delivered_key
        upserts = [("id", row.reply_id), ("location", row.reply_location)]
        if row.kind != "media":
            upserts += [
                ("title", get_json_member(row.payload, "title")),
                (row.check_field, row.check_value),
            ]
        elif (post_id := get_json_member(row.payload, "post_id")) is None:
            continue
        else:
            state_key = build_key(
                state_key, "image", get_json_member(row.payload, "guid")
            )
            upserts += [
                (name, get_json_member(row.payload, name)) for name in ("guid", "name")
            ]
            upserts += [("postid", post_id), ("complete", "false")]
        for name, value in upserts:
            if None not in (name, value):
                fields[state_key, name] = (value, row.request_id)
    return [
        Row(
            state_key=state_key,
            field_name=name,
            field_value=value,
            request_id=request_id,
        )
        for (state_key, name), (value, request_id) in fields.items()
        if state_key.startswith("delivered:")
    ]


def refused_post_requeue(data):
    posts = group_by(
        [row for row in reply_outcomes(data) if row.kind == "post"], "delivered_key"
    )
    all_fatal = [
        rows for rows in posts.values() if all(row.outcome == "fatal" for row in rows)
    ]
    return build_requeue_changes(data, [rows[-1] for rows in all_fatal])


def failed_post_requeue(data):
    posted = {
        r.delivered_key
        for r in reply_outcomes(data)
        if r.kind == "post" and r.is_accepted
    }
    failed = [row for row in data.failures if row.stage == "delivery"]
    return build_requeue_changes(
        data, [row for row in failed if row.delivered_key not in {None, *posted}]
    )


def build_requeue_changes(data, posts):
    undelivered = [
        row
        for row in posts
        if not field(fields_by_state_key(data), row.delivered_key, "id")
    ]
    reset_fields = {
        (state_key, "md5")
        for row in undelivered
        for state_key in (row.feed_key, row.content_key)
    }
    entries = group_by(delivery_entries(data, "record", "category", "image"), "parent")
    delete_keys = {
        entry.state_key for row in undelivered for entry in entries[row.delivered_key]
    }
    return [
        row.plus(
            old_value=row.field_value,
            new_value=None if row.state_key in delete_keys else "",
        )
        for row in state_merge(data)
        if row.state_key in delete_keys
        or ((row.state_key, row.field_name) in reset_fields and row.field_value)
    ]


def image_record(data):
    uploads = [
        row.plus(
            image_key=build_key(
                row.delivered_key, "image", get_json_member(row.payload, "guid")
            ),
            media_id=row.reply_id,
            post_id=get_json_member(row.payload, "post_id"),
            image_guid=get_json_member(row.payload, "guid"),
            file_name=get_json_member(row.payload, "name"),
        )
        for row in accepted(data, "media")
        if get_json_member(row.payload, "post_id") is not None
    ]
    return [
        rows[-1].plus(upload_count=len(rows))
        for rows in group_by(uploads, "image_key").values()
    ]


def post_followups(data):
    planned = []
    for row in accepted(data, "post"):
        if (location := row.reply_location) is None:
            continue
        post = row.plus(post_id=row.reply_id, meta_key=None)
        meta = post.plus(kind="meta", endpoint=location + "/meta")
        planned.append(meta.plus(pos=0, meta_key="feedKey", detail=row.feed_key))
        planned.append(
            meta.plus(pos=1, meta_key="deliveredStoryKey", detail=row.delivered_key)
        )
        tags = parse_json_record(row.payload).get("tags")
        for pos, tag in enumerate(tags if isinstance(tags, list) else []):
            if type(tag) is int:
                endpoint = f"{location}/tags/{tag}"
                planned.append(
                    post.plus(kind="tag", pos=pos, endpoint=endpoint, detail=str(tag))
                )
        if row.userid is not None:
            planned.append(
                post.plus(kind="author", pos=0, endpoint=location, detail=row.userid)
            )
    sent_keys = {(row.kind, row.endpoint, row.pos) for row in data.site_requests}
    return [
        row for row in planned if (row.kind, row.endpoint, row.pos) not in sent_keys
    ]


def media_followups(data):
    planned = []
    for row in accepted(data, "media"):
        image = {
            name: to_json_text(value)
            for name, value in parse_json_record(row.payload).items()
        }
        if None in (image.get("post_id"), image.get("postlocation")):
            continue
        upload = row.plus(media_id=row.reply_id, post_id=image["post_id"])
        meta = {"title": slugify(image.get("name")), "caption": image.get("caption")}
        meta |= {"author": image.get("author"), "date_gmt": image.get("date")}
        planned.append(
            upload.plus(kind="media_meta", endpoint=row.endpoint + row.reply_id, **meta)
        )
        if lower(image.get("featured")) == "true":
            null_meta = dict.fromkeys(meta)
            planned.append(
                upload.plus(
                    kind="featured", endpoint=image["postlocation"], **null_meta
                )
            )
    sent_keys = {(row.kind, row.endpoint) for row in data.site_requests}
    return [row for row in planned if (row.kind, row.endpoint) not in sent_keys]


def elements(record, name, kind):
    array = record.get(name)
    return (
        [value for value in array if type(value) is kind]
        if isinstance(array, list)
        else []
    )


def post_readback(data):
    posts = []
    for row in data.site_posts:
        record = parse_json_record(row.body)
        meta = [
            m
            for m in elements(record, "meta", dict)
            if m.get("key") == "deliveredStoryKey"
        ]
        title = record.get("title")
        values = {
            "post_id": to_json_text(record.get("id")),
            "post_status": to_json_text(record.get("status")),
            "title": title.get("rendered") if isinstance(title, dict) else None,
            "categories": elements(record, "categories", int),
            "tags": elements(record, "tags", int),
            "delivered_key": to_json_text(meta[0].get("value")) if meta else None,
        }
        if values["post_id"] is None:
            posts.append(row.plus(status="error", **dict.fromkeys(values)))
        else:
            posts.append(row.plus(status="ok", **values))
    return posts


def site_reconcile(data):
    live_posts = {
        row.post_location: row for row in post_readback(data) if row.status == "ok"
    }
    records = [row for row in delivered_records(data) if row.post_location is not None]
    findings = []
    for record in records:
        post = live_posts.get(record.post_location)
        if post is None:
            finding = "not_found"
        elif post.delivered_key not in (None, record.delivered_key):
            finding = "other_story"
        else:
            finding = "match" if post.title == record.title else "title_differs"
        titles = {"stored_title": record.title, "live_title": post and post.title}
        findings.append(record.plus(finding=finding, **titles))
    for location in live_posts.keys() - {record.post_location for record in records}:
        titles = {"stored_title": None, "live_title": live_posts[location].title}
        findings.append(
            Row(
                post_location=location, delivered_key="", finding="unrecorded", **titles
            )
        )
    return findings


def delivery_state_repair(data):
    live_posts = {
        row.post_location: row for row in post_readback(data) if row.status == "ok"
    }
    repairs = []
    for key, posts in group_by(
        (live_posts[url] for url in sorted(live_posts)), "delivered_key"
    ).items():
        if (
            not (key or "").startswith("delivered:")
            or ":category:" in key
            or ":image:" in key
        ):
            continue
        old_id, old_location = (
            field(fields_by_state_key(data), key, name) for name in ("id", "location")
        )
        canonical = next(
            (post for post in posts if post.post_location == old_location), posts[0]
        )
        matches_state = (old_id, old_location) == (
            canonical.post_id,
            canonical.post_location,
        )
        repairs.append(
            canonical.plus(
                action=(
                    "restored"
                    if not old_id
                    else "confirmed" if matches_state else "corrected"
                ),
                old_post_id=old_id,
                old_location=old_location,
                surplus_locations=[
                    post.post_location for post in posts if post is not canonical
                ],
            )
        )
    return repairs


def site_reliability(data):
    def aggregate_outcomes(rows, **labels):
        counts = Counter(row.outcome for row in rows)
        completed = len(rows) - counts["pending"]
        return Row(
            **labels,
            site_name=rows[0].site_name,
            requests=len(rows),
            **{
                f"{name}_count": counts[name]
                for name in ("ok", "retried", "fatal", "pending")
            },
            success_rate=(
                (counts["ok"] + counts["retried"]) / completed if completed else None
            ),
        )

    report = []
    for site_rows in group_by_site(data).values():
        report.append(aggregate_outcomes(site_rows, kind="all", is_total=True))
        report += [
            aggregate_outcomes(rows, kind=k, is_total=False)
            for k, rows in group_by(site_rows, "kind").items()
        ]
    return report


def site_outages(data):
    completed = [
        r
        for r in reply_outcomes(data)
        if r.outcome != "pending" and r.site_name is not None
    ]
    outages = []
    for site_rows in group_by(completed, "site_name").values():
        runs = [list(run) for _, run in groupby(site_rows, lambda row: row.is_accepted)]
        for run, next_run in zip(runs, [*runs[1:], None]):
            if len(run) >= 3 and not run[0].is_accepted:
                outages.append(
                    Row(
                        site_name=run[0].site_name,
                        first_request_id=run[0].request_id,
                        last_request_id=run[-1].request_id,
                        started_at=min(row.sent_at for row in run),
                        ended_at=max(row.sent_at for row in run),
                        failed_requests=len(run),
                        stories_hit=len({row.delivered_key for row in run}),
                        recovered_at=next_run and next_run[0].sent_at,
                    )
                )
    return outages


def incomplete_deliveries(data):
    report = []
    for delivered_key, rows in group_by(reply_outcomes(data), "delivered_key").items():
        post_results = [row.is_accepted for row in rows if row.kind == "post"]
        open_followups = sum(not row.is_accepted for row in rows if row.kind != "post")
        problem = {0: "undelivered", 1: open_followups and "partial"}.get(
            sum(post_results), "posted_twice"
        )
        if post_results and problem:
            report.append(
                Row(
                    delivered_key=delivered_key,
                    problem=problem,
                    post_requests=len(post_results),
                    accepted_posts=sum(post_results),
                    open_followups=open_followups,
                    last_sent_at=max(row.sent_at for row in rows),
                )
            )
    return report
