"""Column expressions for payloads: decoding, the CSV landed form and loss kinds."""

from landfall.functions.payload import (
    LANDING_TRIM_CHARS,
    landed_text,
    landing_loss,
    payload_length,
    payload_text,
)

__all__ = ["LANDING_TRIM_CHARS", "landed_text", "landing_loss", "payload_length", "payload_text"]
