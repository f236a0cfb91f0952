"""Test client that simulates how the API nulls out sections a request does not expand."""

import json
import re
from collections.abc import Collection, Mapping
from typing import Any

from enrichflow.sources.clients import ApiResponse, ReplayClient

# Person document fields that the API returns only when the corresponding section is expanded.
FIELD_TO_SECTION = {
    "selfReportedRaces": "reportedDemographics",
    "selfReportedGenders": "reportedDemographics",
    "customFields": "customFields",
}

_JSON_DELIMITER_PATTERN = re.compile(r"[ \t\n\r]*[{:,][ \t\n\r]*")


class SectionReplayClient(ReplayClient):
    """Replay recorded documents with only the requested sections populated, as the API does."""

    def __call__(self, request: Mapping[str, Any], call_no: int) -> ApiResponse | None:
        response = super().__call__(request, call_no)
        requested_sections = (request["expand"] or "").split(",")
        excluded_fields = {
            name
            for name, section in FIELD_TO_SECTION.items()
            if section not in requested_sections
        }
        if not (response and response.payload and excluded_fields):
            return response
        return response._replace(
            payload=_nullify_fields(response.payload, excluded_fields)
        )


def _nullify_fields(text: str, fields: Collection[str]) -> str:
    """Set the given top-level fields of a JSON object to null, leaving all other text unchanged."""
    # Keep numbers as strings. int raises on NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    try:
        document = decoder.decode(text)
    except (ValueError, RecursionError):
        return text
    if not document or not isinstance(document, dict):
        return text
    parts, copy_offset, end = [], 0, 0
    while delimiter_match := _JSON_DELIMITER_PATTERN.match(text, end):
        name, end = decoder.raw_decode(text, delimiter_match.end())
        start = _JSON_DELIMITER_PATTERN.match(text, end).end()
        _, end = decoder.raw_decode(text, start)
        if name in fields:
            parts += [text[copy_offset:start], "null"]
            copy_offset = end
    return "".join([*parts, text[copy_offset:]])
