"""Tables updated incrementally by Structured Streaming as source files arrive.

Records can arrive over a year late and none may be dropped, so no watermarks are used. Each table converges to
the same result regardless of arrival order or micro-batch boundaries.
"""
