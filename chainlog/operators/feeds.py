"""Parse the payloads of both feeds: node subscription frames and webhook bodies."""

from pyspark.sql import DataFrame

from chainlog.functions import strict_json
from chainlog.functions.strict_json import (
    STRING_MARKER,
    mark_values,
    marked_to_json,
    get_marked_type,
    unmark,
    unmark_if,
)
from chainlog.operators.groups import (
    derive_columns,
    derive_column_once,
    first_per_key,
    salted_lookup,
)
from chainlog.operators.wire import IS_VALID, parse_logs

FRAME_KEY = ("connection_id", "frame_no")
RESPONSE_SCHEMA = """connection_id BIGINT, subscriber_id BIGINT, response_no BIGINT, started_at TIMESTAMP,
    status STRING, subscription_id STRING, error_message STRING"""

# Whether a row of ``parse_notifications``, joined to its connection's response, belongs to the subscription.
IS_NOTIFICATION = "frame_no > response_no AND claimed_id = subscription_id"


def extract_responses(frames: DataFrame) -> DataFrame:
    """Parse each connection's lowest-numbered frame as the response to its subscribe request.

    ``status`` is ``error`` if the frame has an error member, even if it also has a result; ``ack`` if its
    result is a string, the ``subscription_id``; and ``none`` otherwise.
    """
    return parse_responses(first_per_key(frames, ["connection_id"], ["frame_no"]))


def parse_responses(first: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse preselected first frames as described in ``extract_responses``, keeping ``passthrough_columns``."""
    parsed = derive_column_once(
        derive_columns(first, marked=mark_values("frame")),
        "members",
        strict_json.parse_members("marked"),
    )
    extracted = derive_columns(
        parsed,
        error=_last_member("members", "error"),
        result=_last_member("members", "result"),
    )
    message = f"{strict_json.parse_object('error.value', {f'{STRING_MARKER}message': 'STRING'})}.{STRING_MARKER}message"
    classified = derive_columns(
        extracted,
        message=message,
        status=f"""CASE WHEN error IS NOT NULL THEN 'error'
            WHEN {get_marked_type("result.value")} = 'string' THEN 'ack' ELSE 'none' END""",
    )
    return classified.selectExpr(
        "connection_id",
        "subscriber_id",
        "frame_no AS response_no",
        "received_at AS started_at",
        "status",
        f"if(status = 'ack', {unmark('result.value')}, NULL) AS subscription_id",
        f"if(status = 'error', coalesce({unmark('message')}, {marked_to_json('error.value')}), NULL) AS error_message",
        *passthrough_columns,
    )


def with_responses(
    rows: DataFrame, answers: DataFrame, frames: DataFrame | None = None
) -> DataFrame:
    """Join frame rows to their connection's response, salting the key since one long connection often causes skew.

    If ``rows`` is expensive to compute, pass its source ``frames`` to be counted instead.
    """
    return salted_lookup(rows, answers, ["connection_id"], "frame_no", sized_by=frames)


def _last_member(members: str, name: str) -> str:
    return f"try_element_at(filter({members}, member -> member.key = '{STRING_MARKER}{name}'), -1)"


def parse_notifications(frames: DataFrame) -> DataFrame:
    """Replace ``frame`` with its subscription id string (``claimed_id``) and its ``log`` object as JSON text."""
    members = {
        f"{STRING_MARKER}params": f"STRUCT<{STRING_MARKER}subscription: STRING, {STRING_MARKER}result: STRING>"
    }
    marked = derive_columns(frames, frame=mark_values("frame"))
    return derive_columns(
        derive_column_once(
            marked,
            "params",
            f"{strict_json.parse_object('frame', members)}.{STRING_MARKER}params",
        ),
        claimed_id=unmark_if(f"params.{STRING_MARKER}subscription", "string"),
        log=unmark_if(f"params.{STRING_MARKER}result", "object"),
    ).drop("params", "frame")


def extract_notification_logs(frames: DataFrame) -> DataFrame:
    """Parse logs from deduplicated frames that follow their connection's ack and match its subscription id."""
    joined = with_responses(
        parse_notifications(frames),
        extract_responses(frames).drop("subscriber_id"),
        frames,
    )
    return parse_logs(
        first_per_key(joined.where(IS_NOTIFICATION), FRAME_KEY, ["received_at"]), "log"
    )


def parse_webhook_bodies(bodies: DataFrame) -> DataFrame:
    """Extract the valid logs from webhook bodies, with the payload ``shape`` and 1-based position ``log_no``.

    Providers post a single log (``flat``), several in an ``array``, or an array nested under
    ``event.logs`` (``envelope``).
    """
    envelope = strict_json.parse_object(
        "_marked",
        {f"{STRING_MARKER}event": f"STRUCT<{STRING_MARKER}logs: ARRAY<STRING>>"},
    )
    marked = derive_columns(
        bodies, _marked=mark_values("body"), _is_array=r"body RLIKE r'\A\s*+\['"
    )
    elements = f"if(_is_array, {strict_json.parse_array('_marked')}, {envelope}.{STRING_MARKER}event.{STRING_MARKER}logs)"
    objects = f"transform(_batch, element -> {unmark_if('element', 'object')})"
    candidates = derive_column_once(marked, "_batch", elements).selectExpr(
        *(name for name in bodies.columns if name != "body"),
        "CASE WHEN _batch IS NULL THEN 'flat' WHEN _is_array THEN 'array' ELSE 'envelope' END AS shape",
        f"posexplode(coalesce({objects}, array(body))) AS (log_no, log)",
    )
    return derive_columns(
        parse_logs(candidates, "log").where(IS_VALID), log_no="log_no + 1"
    )
