"""Executor-side image processing: decoding, cropping views and running network inference."""
