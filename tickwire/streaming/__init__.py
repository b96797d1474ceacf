"""Running streams: micro-batch pipelines, fan-out and resume from checkpoints."""
