"""Audience analytics on the app usage feeds: profiles, reach, identity resolution and models."""
