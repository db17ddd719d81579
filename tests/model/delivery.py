"""Reference model for routing new and updated stories and planning delivery requests."""

import json
from functools import cache
from itertools import count

from tests.model.data import (
    Data,
    escape_entities,
    group_by,
    slugify,
    integer,
    build_key,
    lower,
    md5,
    get_json_member,
    filter_changed,
    format_nullable,
)
from tests.model.feeds import all_readable_stories, story_ingest
from tests.model.sites import is_success, resolve_outcome, classify_error
from tests.model.state import field, fields_by_state_key
from tests.model.stories import (
    gate_stories,
    story_gate,
    story_records,
    valid_publishers,
)


@cache
def subscriber_routes(data):
    routes = []
    for publisher in valid_publishers(data).values():
        for sub in data.subscribers:
            prefix, _, rest = sub.sub_key.partition(":")
            if prefix == "subscribers" and rest.endswith(":" + publisher.feed_name):
                status = (
                    "invalid" if None in (sub.api_url, integer(sub.catid)) else "ok"
                )
                status = status if lower(sub.sub_type) == "wordpress" else "unrouted"
                routes.append(sub.plus(pub_key=publisher.pub_key, status=status))
    return routes


def fan_out(data, stories):
    routes = group_by(
        [route for route in subscriber_routes(data) if route.status == "ok"], "pub_key"
    )
    tag_ids = {row.tax_key: integer(row.tag_id) for row in data.taxonomy}
    pairs = []
    for story in stories:
        for sub in routes[story.pub_key]:
            prefix = f"taxonomy:{sub.sub_type}:{format_nullable(sub.site_name)}:{story.feed_type}:tag:"
            tags = [
                (subject, tag_ids.get(prefix + subject)) for subject in story.subjects
            ]
            key_parts = (sub.sub_type, sub.site_name, story.publisher.source_name)
            pairs.append(
                sub.plus(**story).plus(
                    feed_key=story.publisher.feed_key,
                    delivered_key=build_key("delivered", *key_parts, story.content_key),
                    tags=[tag for _, tag in tags if tag is not None],
                    unknown_subjects=[subject for subject, tag in tags if tag is None],
                )
            )
    return pairs


def compare_check_values(check_field, new, old):
    if check_field == "md5":
        return "same" if new == old else "updated"
    if check_field == "key" or None in (integer(new), integer(old)):
        return "error"
    return "updated" if integer(new) > integer(old) else "same"


def gate(pairs, state):
    classified, first_values = [], {}
    for pair in pairs:
        checks = {
            "content": ("md5", md5(pair.content)),
            "sequence": ("sequence", pair.sequence_text),
        }
        name, value = checks.get(
            lower(pair.publisher.update_check_type), ("key", "value")
        )
        old = first_values.get(
            (pair.delivered_key, name), field(state, pair.delivered_key, name)
        )
        status = (
            "error"
            if value is None
            else "new" if old is None else compare_check_values(name, value, old)
        )
        if status == "new":
            first_values[pair.delivered_key, name] = value
        classified.append(pair.plus(check_field=name, check_value=value, status=status))
    return classified


def plan_uploads(pair, state):
    seen_guids = set()
    for index, image in enumerate(pair.images):
        image_key = build_key(pair.delivered_key, "image", image.image_guid)
        is_duplicate = (
            image.image_guid in seen_guids or field(state, image_key, "id") is not None
        )
        if image.source_url and not (image.image_guid and is_duplicate):
            seen_guids.add(image.image_guid)
            yield image.plus(number=index, image_key=image_key)


def plan_initial_requests(pair, state):
    base_request = pair.plus(seq=0, tags=None, post_id=None)
    yield base_request.plus(kind="post", detail=pair.post_title, tags=pair.tags)
    for image in plan_uploads(pair, state):
        yield base_request.plus(kind="media", seq=image.number, detail=image.source_url)
    yield base_request.plus(kind="meta", detail=pair.feed_key)
    yield base_request.plus(kind="meta", seq=1, detail=pair.delivered_key)


def requests(data, stories, state):
    planned, attached_keys = [], set()
    for pair in gate(fan_out(data, stories), state):
        base_request = pair.plus(seq=0, tags=None, post_id=None)
        category_key = build_key(pair.delivered_key, "category", pair.catid)
        if pair.status == "error":
            continue
        if pair.status == "new":
            planned += plan_initial_requests(pair, state)
        elif (
            category_key not in attached_keys
            and field(state, category_key, "id") is None
        ):
            post_id = field(state, pair.delivered_key, "id")
            planned.append(
                base_request.plus(kind="category", detail=pair.catid, post_id=post_id)
            )
        attached_keys.add(category_key)
    return planned


@cache
def subscriber_fanout(data):
    return fan_out(data, filter_changed(story_gate(data)))


story_tag_ids = subscriber_fanout


@cache
def delivery_gate(data):
    return gate(subscriber_fanout(data), {})


def story_delivery(data):
    return requests(data, filter_changed(story_gate(data)), {})


def delivery_resume(data):
    digests = {
        state_key: fields.get("md5")
        for state_key, fields in fields_by_state_key(data).items()
    }
    return requests(
        data,
        filter_changed(gate_stories(story_records(data), digests)),
        fields_by_state_key(data),
    )


def feed_delivery_run(data):
    return requests(data, story_ingest(data), {})


@cache
def answers(data):
    return {tuple(row.values())[:5]: row for row in data.site_answers}


def with_reply_outcome(data, request):
    request_key = (request.delivered_key, request.kind, request.seq, request.try_no)
    first, retry = (answers(data).get((*request_key, attempt)) for attempt in (1, 2))
    outcome, reply = resolve_outcome(request.kind, first, retry)
    return request.plus(
        outcome=outcome,
        http_code=reply and reply.http_code,
        reply_id=get_json_member(reply.reply_body, "id") if is_success(reply) else None,
        reply_location=reply.reply_location if is_success(reply) else None,
        reason=classify_error(reply.reply_body).reason if outcome == "fatal" else None,
    )


def candidate_deliveries(data):
    """Return all deliverable story-subscriber pairs, including unchanged stories."""
    pairs = gate(fan_out(data, all_readable_stories(data)), {})
    return [pair for pair in pairs if pair.check_value is not None]


@cache
def delivery_retry_loop(data):
    planned = [row for row in feed_delivery_run(data) if row.kind == "post"]
    sent = []
    candidates = group_by(candidate_deliveries(data), "delivered_key")
    for delivered_key, (pair, *_) in group_by(planned, "delivered_key").items():
        for try_no in count(1):
            post = with_reply_outcome(
                data, pair.plus(kind="post", seq=0, try_no=try_no)
            )
            sent.append(post.plus(post_id=post.reply_id, title=post.post_title))
            pair = next(
                (c for c in candidates[delivered_key] if c.poll_id > post.poll_id), None
            )
            if post.outcome != "fatal" or pair is None:
                break
    return sent


def run_request_chain(data, post, steps):
    is_stopped, media_ids = False, {}
    for kind, seq in steps:
        row = post.plus(
            kind=kind, seq=seq, outcome="unsent", endpoint=None, reason=None
        )
        if not is_stopped:
            endpoints = {
                "media": f"{post.api_url}media/",
                "featured": post.reply_location,
                "media_meta": f"{post.api_url}media/{media_ids.get(seq)}",
                "meta": f"{post.reply_location}/meta",
            }
            row = with_reply_outcome(data, row.plus(endpoint=endpoints[kind]))
            is_stopped = row.outcome in ("fatal", "pending")
            if kind == "media":
                media_ids[seq], is_stopped = row.reply_id, row.reply_id is None
        yield row.plus(media_id=media_ids.get(seq))


def post_completion(data):
    rows = []
    for post in delivery_retry_loop(data):
        if None not in (post.post_id, post.reply_location):
            image_steps = [
                (kind, image.number)
                for image in plan_uploads(post, {})
                for kind in ("media", "featured", "media_meta")
                if kind != "featured" or image.number == 0
            ]
            rows += run_request_chain(data, post, image_steps)
            rows += run_request_chain(data, post, [("meta", 0), ("meta", 1)])
    return rows


def live_delivery(data):
    planned = group_by(feed_delivery_run(data), "delivered_key")
    rows = [row for row in post_completion(data) if row.outcome != "unsent"]
    for post in delivery_retry_loop(data):
        rows.append(post.plus(endpoint=f"{post.api_url}posts/", post_id=None))
        if post.post_id is not None:
            for catid in {row.catid for row in planned[post.delivered_key]} - {
                post.catid
            }:
                endpoint = f"{post.api_url}posts/{post.post_id}/categories/{catid}"
                rows.append(post.plus(kind="category", endpoint=endpoint))
    return rows


def outbox_send_order(data):
    rows = []
    for planned in group_by(feed_delivery_run(data), "delivered_key").values():
        steps, last_step_by_kind = [], {}
        for request in planned:
            followup_kinds = ["featured"] * (request.seq == 0) + ["media_meta"]
            for kind in [request.kind] + followup_kinds * (request.kind == "media"):
                dependency = (
                    None
                    if kind == "post"
                    else "post" if kind == request.kind else "media"
                )
                ordering = {
                    "step_no": len(steps),
                    "needs_step": last_step_by_kind.get(dependency),
                }
                last_step_by_kind[kind] = len(steps)
                steps.append(request.plus(kind=kind, **ordering))
        rows += steps
    return rows


def story_backfill(data):
    planned = []
    for delivered_key, pairs in group_by(
        fan_out(data, story_gate(data)), "delivered_key"
    ).items():
        if filter_changed(pairs) or field(
            fields_by_state_key(data), delivered_key, "id"
        ):
            continue
        post, *older = sorted(pairs, key=lambda pair: (-pair.arrival_id, pair.sub_key))
        planned += plan_initial_requests(post, {})
        extra_categories = group_by(
            [pair for pair in older if pair.catid != post.catid], "catid"
        )
        for seq, catid in enumerate(sorted(extra_categories)):
            latest = extra_categories[catid][0]
            planned.append(
                latest.plus(kind="category", seq=seq, detail=catid, tags=None)
            )
    return planned


def archive_migration(data):
    archive_data = Data(data.folder)
    archive_data.publishers = [
        row
        for row in data.publishers
        if row.feed_type == "Migration" and lower(row.phase_type) == "singlephase"
    ]
    return [
        post.plus(
            endpoint=post.api_url + "posts/",
            author=post.userid,
            catid=integer(post.catid),
            title=post.post_title,
            image_urls=[image.source_url for image in plan_uploads(post, {})],
        )
        for post in feed_delivery_run(archive_data)
        if post.kind == "post"
    ]


def post_payloads(data):
    posts = []
    for pair in delivery_gate(data):
        if pair.status == "new":
            fields = {
                "date": pair.post_date,
                "title": pair.post_title,
                "content": pair.content,
            }
            fields |= {"excerpt": pair.excerpt, "author": pair.userid}
            body = {
                k: escape_entities(v, keep_controls=True)
                for k, v in fields.items()
                if v is not None
            }
            body |= {"categories": [integer(pair.catid)], "tags": pair.tags}
            payload = json.dumps(body, separators=(",", ":"))
            posts.append(pair.plus(endpoint=pair.api_url + "posts/", payload=payload))
    return posts


def post_updates(data):
    updates, current_values = [], {}
    for pair in delivery_gate(data):
        field_key = (pair.delivered_key, pair.check_field)
        post_id = field(fields_by_state_key(data), pair.delivered_key, "id")
        old = current_values.get(
            field_key, field(fields_by_state_key(data), *field_key)
        )
        if not post_id or None in (old, pair.check_value):
            continue
        if compare_check_values(pair.check_field, pair.check_value, old) == "updated":
            current_values[field_key] = pair.check_value
            endpoint = f"{pair.api_url}posts/{post_id}"
            updates.append(
                pair.plus(old_value=old, endpoint=endpoint, title=pair.post_title)
            )
    return updates


def category_attach(data):
    requests_by_key = {}
    for pair in subscriber_fanout(data):
        post_id = field(fields_by_state_key(data), pair.delivered_key, "id")
        category_key = build_key(pair.delivered_key, "category", pair.catid)
        if post_id and field(fields_by_state_key(data), category_key, "id") is None:
            endpoint = f"{pair.api_url}posts/{post_id}/categories/{pair.catid}"
            requests_by_key.setdefault(
                category_key, pair.plus(category_key=category_key, endpoint=endpoint)
            )
    return list(requests_by_key.values())


def media_uploads(data):
    return [
        pair.plus(
            **image,
            pos=image.number,
            featured=image.number == 0,
            endpoint=pair.api_url + "media/",
            upload_name=slugify(image.file_name),
        )
        for pair in delivery_gate(data)
        if pair.status == "new"
        for image in plan_uploads(pair, fields_by_state_key(data))
    ]
