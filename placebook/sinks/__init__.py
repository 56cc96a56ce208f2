"""Writers and matching readers for tables, language documents and manifests."""
