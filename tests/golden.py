"""A small hand-written shop (made up for the tests) and its expected results."""

HOME_PAGE = (
    '<a href="/books/c20">Books</a> <A HREF=\'/toys/c3?from=nav\'>Toys</A> '
    '<a href=/books/c020>Again</a>\n'
    '<a href="/pens/c31/x/c99">Pens</a> <a href="/cart">Cart</a> <a href="/C7">Caps</a> '
    '<a name="top">Top</a>\n'
    '<!-- <a href="/old/c8">Old</a> --> <script>var s = "<a href=\'/js/c9\'>";</script>'
)

CATEGORY_CAPTURES = [
    (1, 3, 200, '{"data":[{"id":32,"name":"Đồ chơi gỗ","parent_id":3,"is_leaf":true,'
                '"url_path":"wood/c32"},{"id":31,"name":"Pens","parent_id":3}]}'),
    (2, 20, 200, '{"data":[{"id":201,"name":"Novels","parent_id":2,"is_leaf":null},'
                 '{"id":202,"name":"Comics","is_leaf":true}]}'),
    (3, 31, 200, '{"data":[{"id":311,"name":"Ink","parent_id":31,"is_leaf":true}]}'),
    (4, 32, 200, '{"data":[{"id":999,"name":"Below a leaf"}]}'),
    (5, 201, 500, '{"data":[{"id":998,"name":"Bad status"}]}'),
]

# (ord, id, name, parent_id, level, is_leaf)
TAXONOMY = [
    ([3], 3, "ROOT_3", None, 1, False),
    ([3, 0], 32, "Đồ chơi gỗ", 3, 2, True),
    ([3, 1], 31, "Pens", 3, 2, False),
    ([3, 1, 0], 311, "Ink", 31, 3, True),
    ([20], 20, "ROOT_20", None, 1, False),
    ([20, 0], 201, "Novels", 2, 2, None),
    ([20, 1], 202, "Comics", None, 2, True),
    ([31], 31, "ROOT_31", None, 1, False),
    ([31, 0], 311, "Ink", 31, 2, True),
]

LISTING_CAPTURES = [
    (11, 32, 200, '{"data":[{"id":1,"sku":"A","name":"Top","price":1000,"quantity_sold":{"value":7},'
                  '"primary_category_path":"1/3/32"},{"id":2,"sku":"B","name":"Cube","price":2500.5,'
                  '"primary_category_path":"1/3/39"}]}'),
    (12, 311, 200, '{"block":{"data":[{"id":2,"sku":"B2","name":"Cube again","price":9,'
                   '"quantity_sold":null,"primary_category_path":"311"},{"id":3,"sku":"C",'
                   '"name":"Blue ink","price":50,"quantity_sold":{"value":null},'
                   '"primary_category_path":"1/3/31/311"}]}}'),
    (13, 202, 200, '{"data":[],"block":{"data":[{"id":4,"sku":"D","name":"Hidden","price":1,'
                   '"primary_category_path":"202"}]}}'),
]
