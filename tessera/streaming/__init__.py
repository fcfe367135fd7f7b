"""Incremental jobs on Structured Streaming: resumable loads and maintained views."""

from tessera.streaming.disruptions import maintain_disruptions, read_disruptions
from tessera.streaming.incremental import (
    ingest_weather,
    maintain_answers_view,
    read_batches_view,
    read_weather_target,
)

__all__ = ["ingest_weather", "maintain_answers_view", "maintain_disruptions", "read_batches_view", "read_disruptions",
           "read_weather_target"]
