"""Structured Streaming jobs that incrementally update tables as feed data and requests arrive.

Corrections can arrive arbitrarily late, so no job uses a watermark or drops late rows. Each job
returns a configured writer that checkpoints to the warehouse; the caller sets the trigger.
"""
