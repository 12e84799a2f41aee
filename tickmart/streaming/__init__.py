"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Every job takes a warehouse and a streaming DataFrame and returns a writer; the caller sets the trigger
and starts it. No job uses a watermark, because rows may arrive years late and must still be processed.
Each micro-batch is committed exactly once, even across restarts.
"""
