{{overviews}}
