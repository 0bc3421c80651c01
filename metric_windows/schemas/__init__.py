"""Default message definitions for each wire format: a JSON example and an Avro schema."""

from importlib.resources import files

MESSAGE_EXAMPLE = (
    files(__name__).joinpath("message_example.json").read_text(encoding="utf-8")
)
MESSAGE_AVRO_SCHEMA = (
    files(__name__).joinpath("message.avsc").read_text(encoding="utf-8")
)
