"""A restricted metrics API that exposes four tools over four approved views."""
