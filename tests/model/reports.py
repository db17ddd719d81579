"""Reference model for feed and story reports."""

from collections import Counter, defaultdict
from itertools import combinations, takewhile

from tests.model.data import (
    Row,
    group_by,
    normalize_whitespace,
    filter_changed,
    value,
    format_nullable,
)
from tests.model.delivery import fan_out, subscriber_fanout
from tests.model.feeds import (
    feed_split,
    valid_publisher_polls,
    phase_stories,
    story_ingest,
)
from tests.model.stories import readable, story_gate, valid_publishers


def feed_health(data):
    polls_by_feed = group_by(valid_publisher_polls(data), "pub_key")
    report = []
    for pub_key in valid_publishers(data):
        polls = polls_by_feed[pub_key]
        failure_flags = [poll.load_status != "ok" for poll in polls]
        report.append(
            Row(
                pub_key=pub_key,
                polls=len(polls),
                failed_polls=sum(failure_flags),
                empty_polls=sum(
                    poll.load_status == "ok" and not poll.texts for poll in polls
                ),
                changed_polls=len(filter_changed(polls)),
                unchanged_polls=sum(poll.status == "same" for poll in polls),
                last_change_at=max(
                    (poll.fetched_at for poll in filter_changed(polls)), default=None
                ),
                failing_streak=len(list(takewhile(bool, reversed(failure_flags)))),
            )
        )
    return report


def ingest_funnel(data):
    stages = {
        "polls": valid_publisher_polls(data),
        "changed_polls": filter_changed(valid_publisher_polls(data)),
        "items_seen": feed_split(data),
        "items_passed": filter_changed(feed_split(data)),
        "stories_loaded": phase_stories(data),
        "new_stories": [row for row in story_ingest(data) if row.status == "new"],
        "updated_stories": [
            row for row in story_ingest(data) if row.status == "updated"
        ],
    }
    counts = defaultdict(lambda: dict.fromkeys(stages, 0))
    for stage, rows in stages.items():
        for row in rows:
            feed_type = row.publisher.feed_type
            counts[row.fetched_at.date(), "none" if feed_type is None else feed_type][
                stage
            ] += 1
    return [
        Row(poll_date=day, feed_type=kind, **row) for (day, kind), row in counts.items()
    ]


def feed_item_changes(data):
    id_tags = {"RSS": "guid", "GenericXML": "cId", "Migration": "article_uid"}
    changes, snapshots = [], {}
    for (poll_id, pub_key), items in group_by(
        feed_split(data), "poll_id", "pub_key"
    ).items():
        id_tag = id_tags.get(items[0].publisher.feed_type, "id")
        current = {
            normalize_whitespace(value(item.root, id_tag)): item.item_xml
            for item in reversed(items)
        }
        previous_id, previous = snapshots.get(pub_key, (None, {}))
        snapshots[pub_key] = (poll_id, current)
        poll = Row(poll_id=poll_id, pub_key=pub_key, previous_poll_id=previous_id)
        for item_id in (current | previous).keys() - {""}:
            if current.get(item_id) != previous.get(item_id):
                kind = "edited" if item_id in current else "removed"
                kind = kind if item_id in previous else "added"
                changes.append(poll.plus(item_id=item_id, change_kind=kind))
    return changes


def story_versions(data):
    history = []
    for arrivals in group_by(story_gate(data), "content_key").values():
        versions = []
        for arrival in arrivals:
            if arrival.status != "same":
                versions.append([])
            versions[-1].append(arrival)
        for index, (rows, next_version) in enumerate(
            zip(versions, [*versions[1:], None])
        ):
            history.append(
                rows[0].plus(
                    version_no=index + 1,
                    from_arrival_id=rows[0].arrival_id,
                    to_arrival_id=next_version and next_version[0].arrival_id,
                    seen_count=len(rows),
                    feed_count=len({row.pub_key for row in rows}),
                    first_seen_at=min(row.received_at for row in rows),
                    is_revert=any(
                        prior[0].story_md5 == rows[0].story_md5
                        for prior in versions[:index]
                    ),
                )
            )
    return history


def missed_deliveries(data):
    first_feeds = {
        row.content_key: row.pub_key for row in story_gate(data) if row.status == "new"
    }
    return [
        pairs[0].plus(
            missed_count=len(pairs), first_pub_key=first_feeds[pairs[0].content_key]
        )
        for pairs in group_by(fan_out(data, story_gate(data)), "delivered_key").values()
        if not filter_changed(pairs)
    ]


def taxonomy_gaps(data):
    unmapped_subjects = {
        (format_nullable(pair.site_name), subject, pair.content_key)
        for pair in subscriber_fanout(data)
        for subject in pair.unknown_subjects
        if subject
    }
    counts = Counter((site, subject) for site, subject, _ in unmapped_subjects)
    gaps = [
        Row(site_name=site, subject=text, story_count=n)
        for (site, text), n in counts.items()
    ]
    gaps.sort(key=lambda gap: (-gap.story_count, gap.subject))
    site_groups = group_by(gaps, "site_name").values()
    return [
        gap.plus(gap_rank=rank)
        for group in site_groups
        for rank, gap in enumerate(group, 1)
    ]


def feeds_by_story(data):
    """Return the distinct feeds for each story with a GUID, in order of first arrival."""
    stories = group_by([row for row in readable(data) if row.guid], "content_key")
    return [
        list(dict.fromkeys(row.pub_key for row in rows)) for rows in stories.values()
    ]


def feed_overlap(data):
    story_counts = Counter(feed for feeds in feeds_by_story(data) for feed in feeds)
    pair_counts = Counter(
        pair for feeds in feeds_by_story(data) for pair in combinations(feeds, 2)
    )
    report = []
    for a, b in {tuple(sorted(pair)) for pair in pair_counts}:
        shared = pair_counts[a, b] + pair_counts[b, a]
        overlap = Row(
            feed_a=a, feed_b=b, shared_stories=shared, a_first=pair_counts[a, b]
        )
        report.append(
            overlap.plus(jaccard=shared / (story_counts[a] + story_counts[b] - shared))
        )
    return report


def feed_origin_rank(data):
    out_edges = {feed: [] for feeds in feeds_by_story(data) for feed in feeds}
    for origin, *later_feeds in feeds_by_story(data):
        for feed in later_feeds:
            out_edges[feed].append(origin)
    scores = {feed: 1 / len(out_edges) for feed in out_edges}
    for _ in range(20):
        contributions = Counter()
        for feed, score in scores.items():
            for target in (targets := out_edges[feed] or out_edges):
                contributions[target] += score / len(targets)
        scores = {
            feed: 0.15 / len(out_edges) + 0.85 * contributions[feed]
            for feed in out_edges
        }
    origin_counts = Counter(feeds[0] for feeds in feeds_by_story(data))
    return [
        Row(pub_key=f, originated=origin_counts[f], origin_score=s)
        for f, s in scores.items()
    ]


def duplicate_story_groups(data):
    groups, first_seen = {}, {}
    for story in readable(data):
        if story.guid:
            groups.setdefault(story.content_key, {story.content_key})
            values = [
                normalize_whitespace(story.post_title).lower(),
                normalize_whitespace(story.content),
            ]
            for dedup_key in filter(lambda pair: pair[1], enumerate(values)):
                first_content_key = first_seen.setdefault(dedup_key, story.content_key)
                if first_content_key not in groups[story.content_key]:
                    merged = groups[story.content_key] | groups[first_content_key]
                    groups.update(dict.fromkeys(merged, merged))
    return [
        Row(content_key=k, group_key=min(g), group_size=len(g))
        for k, g in groups.items()
    ]
