${stored_evidence}, ${exact}
