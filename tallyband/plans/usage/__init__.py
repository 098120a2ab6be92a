"""Jobs that build the published usage tables, and audits of their inputs."""
