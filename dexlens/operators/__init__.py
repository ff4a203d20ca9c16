"""DataFrame operators: staging, mergeable state, marts, endpoints, reports and checks."""
