"""Streaming queries that update warehouse tables as files arrive.

Each query stores its checkpoint in the warehouse and resumes from it on restart. No watermarks are
used, because a filing may arrive years late and must still be loaded. By default a query processes
the available data and then stops; pass ``trigger_interval="1 minute"`` to keep it running.
"""
